"""Predefined queries. Each takes a SparkSession and a snapshot directory and returns a DataFrame.

Snapshots are never modified. Queries that load or rewrite a table run the real job on a trial table
in the shared scratch folder, initialized from the snapshot's rows without copying them.

Most modules have a companion ``_sql`` module with reference implementations in plain DuckDB SQL.
The tests compare the results of the two.
"""
