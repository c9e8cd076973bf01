"""Batch jobs that compose operators and write tables, with writes ordered so that jobs are safe to interrupt."""
