"""Boosted-tree models and their validation."""
