"""Models trained on the event archive with Spark ML."""
