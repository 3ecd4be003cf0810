"""Data quality checks: declarative column tests, source freshness, reconciliation and outlier detection."""
