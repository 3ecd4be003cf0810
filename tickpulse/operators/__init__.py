"""DataFrame operators not built into Spark, designed to avoid task skew on hot keys."""
