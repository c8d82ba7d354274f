"""Operators that turn raw text, pages and embeddings into training data for language models.

All operators process texts without truncation and return an empty result for empty input. Each
docstring describes how nulls, duplicate rows and output column name collisions are handled.
"""

from pyspark import cloudpickle

import lintel

# Pickle this package by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(lintel)
