"""Explicit schemas, readers, and parsers that turn raw API responses into typed rows."""
