"""Trip features, duration predictions, online learning and monitoring on Spark."""
