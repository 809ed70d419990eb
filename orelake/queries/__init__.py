"""Every job and report as a function of (spark, data_dir) that returns a DataFrame.

`data_dir` holds a read-only snapshot of the shop's tables (see `orelake.sources.dataset`).
Jobs that write use a new scratch lake and return the output read back from it, so these functions
act as dry runs of the real jobs. Each module has a companion NAME_sql.py with reference queries in
DuckDB SQL, written for clarity rather than for scale; the tests compare the two.
"""
