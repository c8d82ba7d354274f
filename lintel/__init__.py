"""Lintel: loading, cleaning, feature engineering and model evaluation for tabular data on Spark."""

__version__ = "0.1.0"
