"""Batch jobs that validate their results and publish them to an output directory."""
