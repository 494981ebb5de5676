"""Query plan utilities: skew-resistant joins, lineage truncation and concurrent actions."""
