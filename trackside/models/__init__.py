"""Models trained on real-time feed history with Spark ML and scored in Spark SQL."""
