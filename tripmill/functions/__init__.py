"""Column expressions that use Spark built-in functions and are independent of the session time zone."""
