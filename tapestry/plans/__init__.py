"""Complete jobs: each takes a SparkSession and a landing folder and returns a DataFrame."""
