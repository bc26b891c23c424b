"""A PySpark sales mart: from distributors' raw files to a star schema, KPIs and forecasts."""
