"""Market trade and news sentiment analytics on Apache Spark."""
