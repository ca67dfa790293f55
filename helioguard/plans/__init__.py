"""Named jobs. Each takes a session and the folder holding the input tables
(``<name>.parquet``) and returns its result as a DataFrame."""
