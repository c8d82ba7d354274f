"""Feature preparation as ``pyspark.ml`` stages that can be saved and reloaded."""
