"""DataFrame -> DataFrame operators. Each takes column names and parameters, never paths."""
