"""Data quality: validation, profiling, duplicates, schema conformance and integrity."""
