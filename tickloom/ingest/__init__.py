"""Load landed API responses into the raw tables and quarantine invalid ones.

Every load is idempotent and safe to rerun, including after an interruption.
"""
