"""Machine learning models trained on trades and news."""
