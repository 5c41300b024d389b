"""Column expressions composed of Spark built-in functions. Malformed input yields null, never an error."""
