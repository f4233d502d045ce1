"""Test helpers for comparing results and injecting job failures."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from buycast.sources.files import Folder


def run_sql(data_dir, sql, **tables):
    """Run DuckDB SQL against a data directory and any additional Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_same_rows(df, expected):
    """Assert that a DataFrame has an Arrow table's columns, types and rows, ignoring row order."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_columns = [f.name for f in actual.schema if not _is_double(f.type)]
    sort_keys = [(name, "ascending") for name in exact_columns]
    for name, *columns in zip(
        actual.column_names, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        actual_col, expected_col = columns
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if name in exact_columns:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {actual_col} is not {expected_col}"
        else:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )


def _is_double(dtype):
    return pa.types.is_floating(dtype.value_type if pa.types.is_list(dtype) else dtype)


def collect_sorted_rows(df):
    """Collect a DataFrame's rows into a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))


def brute_force_auc(labels, scores):
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1, None]
    negatives = scores[None, labels == 0]
    return float(((positives > negatives) + (positives == negatives) / 2).mean())


def physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_conf(spark, values):
    """Override Spark session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def interrupt_at_publish(name, version, published=False):
    """Inject a failure when a table version is published and assert that the block raises it.

    The failure occurs just before publishing, or just after if `published` is true.
    """
    original_create_json = Folder.create_json

    def failing_create_json(folder, file_name, content):
        is_target = (
            folder.path.endswith(f"/{name}") and int(Path(file_name).stem) == version
        )
        if published or not is_target:
            original_create_json(folder, file_name, content)
        if is_target:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(Folder, "create_json", failing_create_json):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
