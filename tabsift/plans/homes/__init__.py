"""Home sales: extracts, feature engineering and error analysis of the price estimate."""
