"""Column expressions and SQL fragments. Nothing here reads data or starts a Spark job."""
