"""Column expressions for parsing and formatting sales values and generating keys, using only Spark built-ins."""
