"""Analytics and data-quality jobs for a chain of vehicle service centers, on Spark."""
