"""Named queries over a directory of input tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. A query that wraps a job runs
it in a scratch directory and returns the output it wrote. Each module's ``<module>_sql`` counterpart holds
reference implementations in plain DuckDB SQL, which are not designed to scale; the tests compare their results.
"""
