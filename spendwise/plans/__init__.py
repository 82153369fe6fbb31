"""Jobs over the input tables.

Each public function takes a Spark session and the folder holding the
tables and returns a DataFrame.  Only single values reach the driver: row
counts behind size checks, file fingerprints, registry entries and the
few indicator levels the model uses.
Where a job's result can be stated in plain SQL, the module also holds
that SQL as a constant, written for DuckDB over the same tables, and the
tests compare the two.
"""
