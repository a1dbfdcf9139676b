"""Models that are trained and scored on Spark."""
