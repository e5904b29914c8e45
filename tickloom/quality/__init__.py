"""Data tests, freshness checks, and diagnostics that identify rows and dates needing repair."""
