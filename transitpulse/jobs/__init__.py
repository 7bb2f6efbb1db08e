"""Idempotent batch jobs that connect plans to their outputs."""
