"""Batch jobs that chain operators, write their output and are safe to rerun."""
