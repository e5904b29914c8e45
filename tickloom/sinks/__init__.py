"""Parquet table sinks with replace, append and merge write modes."""
