"""Analytics jobs for a grocery delivery service, written as PySpark DataFrame programs."""
