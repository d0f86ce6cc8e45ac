"""Column expressions. All use Spark SQL built-ins, work in ANSI mode and are independent of the session time zone."""
