"""Structured Streaming jobs that keep the batch jobs' tables up to date."""
