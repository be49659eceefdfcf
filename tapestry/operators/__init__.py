"""DataFrame -> DataFrame building blocks over the report tables."""
