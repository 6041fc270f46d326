"""Batch jobs that read stored tables, apply operators, and write results and reports."""
