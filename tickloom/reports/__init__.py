"""Dashboard reports built from the fact and forecast models, whether materialized or derived."""
