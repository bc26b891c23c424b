"""Reports beyond the gold KPIs: subtotals, trends, portfolios and estimates."""
