"""Query plans: each function takes (spark, base folder) and returns a lazy DataFrame.

A plan reads the raw input tables it needs from the base folder and composes
operators from ``finlake.operators``. Nothing is computed until an action runs.
Reference SQL (DuckDB dialect, over the raw tables registered as views under
their names) sits beside the plans as ``*_SQL`` constants; the tests compare each
plan with it.
"""
