"""Batch jobs that chain operators, write their output and log their progress."""
