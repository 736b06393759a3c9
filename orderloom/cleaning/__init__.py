"""Convert raw, string-typed exports into typed tables and report data quality issues."""
