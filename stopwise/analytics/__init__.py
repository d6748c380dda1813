"""Reports over the stored tables. Each report takes DataFrames and returns a DataFrame."""
