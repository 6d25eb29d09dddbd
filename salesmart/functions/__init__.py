"""Column expressions using Spark built-in functions. All work with ANSI mode on or off."""
