"""Jobs: each reads stored tables below a data folder and returns a DataFrame."""
