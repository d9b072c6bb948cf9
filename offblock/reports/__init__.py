"""Reports on the flight fact table. Each takes DataFrames and returns the data for one chart."""
