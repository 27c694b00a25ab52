"""Row-local column expressions built from Spark SQL functions only."""
