"""Batch jobs that read and write storage. Each is safe to rerun, even after an interruption."""
