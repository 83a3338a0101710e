"""Model training, tuning, persistence and inspection with MLlib."""
