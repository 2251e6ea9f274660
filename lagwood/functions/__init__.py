"""Column expressions that use only built-in Spark functions and work in ANSI mode."""
