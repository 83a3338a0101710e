"""Customer value and churn analytics for online shops, on Apache Spark."""
