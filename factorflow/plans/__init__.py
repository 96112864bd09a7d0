"""Jobs: each reads the logs from a folder of tables and returns its result as a DataFrame."""
