"""Batch jobs that write their tables under an output directory and report their results."""
