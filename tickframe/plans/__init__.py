"""Whole jobs.  Each takes a Spark session and the folder that holds the
input Parquet tables, runs its steps and returns its result as a DataFrame."""
