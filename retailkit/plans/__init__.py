"""Plans: the retail jobs as functions from DataFrames to DataFrames."""
