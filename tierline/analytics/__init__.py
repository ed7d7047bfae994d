"""Reports on event DataFrames, from data audits to user behaviour."""
