"""End-to-end jobs over a folder of tables; each returns its result as a DataFrame."""
