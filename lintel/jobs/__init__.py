"""Batch job entry points. Each takes its paths as arguments and is safe to rerun."""
