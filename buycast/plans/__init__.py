"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take an `output_dir`. The `*_sql` modules contain reference queries in
plain DuckDB SQL that share no code with the corresponding jobs; the tests compare their results.
"""
