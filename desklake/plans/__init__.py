"""Batch jobs that write tables: extracts, loads, merges and their logs."""
