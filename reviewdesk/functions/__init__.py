"""Column expressions for the service's business rules, using only built-in Spark functions."""
