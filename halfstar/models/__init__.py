"""Rating models: fitting, tuning, diagnostics and recommendations."""
