"""Load, clean, audit and analyse a retail bank's data with Apache Spark."""
