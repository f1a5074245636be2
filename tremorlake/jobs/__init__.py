"""Batch jobs that read from and write to storage. All of them are safe to rerun."""
