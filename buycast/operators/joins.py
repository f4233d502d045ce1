"""Many-to-one joins that handle large lookup tables and skewed join keys.

Two session settings control them:

- `spark.buycast.broadcastBytes`: the maximum size of a broadcast lookup table.
- `spark.buycast.taskRows`: the maximum rows per key that a single join task should process.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buycast.sources.workspace import checkpoint_rows

BROADCAST_BYTES_CONF = "spark.buycast.broadcastBytes"
TASK_ROWS_CONF = "spark.buycast.taskRows"

HASH_ENTRY_BYTES = 48
VALUE_BYTES = 8
SAMPLED_ROWS_PER_TASK = 50
MAX_SALTED_KEYS = 10_000
MAX_SALTS = 100_000
PARTITION_ROWS = 1_000_000
SHORT_ROW_BYTES = 80

_LOG = logging.getLogger(__name__)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 2**20)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort or join task."""
    return int(spark.conf.get(TASK_ROWS_CONF, "250000"))


def further_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return a partition count to sort `row_count` short rows in memory; None if Spark's suffices.

    Spark may pick too few, as it coalesces partitions by compressed size, down to one per core.
    """
    required = math.ceil(row_count / PARTITION_ROWS)
    cores = spark.sparkContext.defaultParallelism
    if required > int(spark.conf.get("spark.sql.shuffle.partitions")):
        return required
    return math.ceil(required / cores) * cores if required > cores else None


def equivalent_short_row_count(row_count: int, bytes_per_row: float) -> int:
    """Return the number of short rows that use as much memory as `row_count` wider rows."""
    return math.ceil(row_count * max(1, bytes_per_row / SHORT_ROW_BYTES))


def estimate_row_bytes(values: int) -> int:
    """Estimate the bytes a row with `values` numeric or date fields uses in a join hash table."""
    return HASH_ENTRY_BYTES + VALUE_BYTES * values


def estimate_lookup_bytes(lookup: DataFrame) -> int:
    """Scan a table of numbers, dates and strings to estimate its hash table size in bytes."""
    string_columns = [name for name, dtype in lookup.dtypes if dtype == "string"]
    string_bytes_sql = "".join(
        f" + coalesce(sum(octet_length({name})), 0)" for name in string_columns
    )
    return lookup.selectExpr(
        f"count(*) * {estimate_row_bytes(len(lookup.columns))}{string_bytes_sql}"
    ).first()[0]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Join `rows` to a lookup with unique keys: a broadcast join if small, else a salted join.

    `size` is an upper bound in bytes; if omitted, the lookup is checkpointed and measured.
    Pass the `row_count` of `rows` to scale the partition count of a salted join.
    """
    if size is None:
        lookup = checkpoint_rows(lookup)
        size = estimate_lookup_bytes(lookup)
    if size <= get_broadcast_limit(rows.sparkSession):
        joined = rows.join(F.broadcast(lookup), list(keys), how)
    else:
        joined = salted_join(
            rows, lookup, keys, how, _estimate_hot_keys(rows, keys), row_count
        )
    return joined.selectExpr(*dict.fromkeys([*rows.columns, *joined.columns]))


def _estimate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / get_rows_per_task(rows.sparkSession))
    sample = rows.select(*keys).sample(fraction, seed=0)
    estimates = sample.groupBy(*keys).agg((F.count("*") / fraction).alias("key_rows"))
    return find_hot_keys(estimates, keys, "key_rows")


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Return the keys that exceed the per-task row limit, with the number of `salts` for each.

    `key_counts` has one row per key. The result is capped to the hottest keys to bound its size.
    Omitted keys are joined without salting, so the counts may be estimates.
    """
    limit = get_rows_per_task(key_counts.sparkSession)
    salts_expr = f"INT(least(ceil({count_column} / {limit}), {MAX_SALTS})) AS salts"
    hot_keys = key_counts.where(f"{count_column} > {limit}").selectExpr(
        *keys, salts_expr
    )
    hot_keys = checkpoint_rows(hot_keys.orderBy(F.desc("salts")).limit(MAX_SALTED_KEYS))
    if hot_keys.selectExpr(
        f"count(*) = {MAX_SALTED_KEYS} OR max(salts) = {MAX_SALTS}"
    ).first()[0]:
        _LOG.warning(
            "some values of %s stay hotter than %s allows; raise it",
            keys,
            TASK_ROWS_CONF,
        )
    return hot_keys


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame,
    row_count: int = 0,
) -> DataFrame:
    """Run a shuffle join that salts `hot_keys` and replicates only those keys' lookup rows.

    The salt is derived from the source partition ID, so even identical rows are distributed. `how`
    can be any join type that drops unmatched lookup rows.
    """
    keys, hot_keys = list(keys), F.broadcast(hot_keys)
    salted_rows = rows.join(hot_keys, keys, "left").withColumn(
        "salt", F.expr("spark_partition_id() % coalesce(salts, 1)")
    )
    salted_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "salt", F.expr("explode(sequence(0, coalesce(salts, 1) - 1))")
    )
    salted_rows = salted_rows.drop("salts")
    salted_lookup = salted_lookup.drop("salts")
    return shuffle_join(
        salted_rows, salted_lookup, [*keys, "salt"], how, row_count
    ).drop("salt")


def shuffle_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int = 0,
) -> DataFrame:
    """Run a sort-merge join, hinted so Spark does not broadcast based on compressed file sizes.

    Pass the `row_count` of the larger side to scale the partition count.
    """
    if num_partitions := further_partitions(rows.sparkSession, row_count):
        rows = rows.repartition(num_partitions, *keys)
        other = other.repartition(num_partitions, *keys)
    return rows.join(other.hint("merge"), list(keys), how)


def nested_join(
    rows: DataFrame,
    key_lookup: DataFrame,
    subkey_lookup: DataFrame,
    keys: Sequence[str],
    subkey: str,
    row_count: int = 0,
) -> DataFrame:
    """Inner join `key_lookup` on `keys` and `subkey_lookup` on `keys` plus `subkey` in one shuffle.

    All three inputs are co-partitioned by `keys`, which must not be skewed. With a plain
    repartition, Spark would shuffle again for the join that has the extra key.
    """
    spark = rows.sparkSession
    num_partitions = (
        further_partitions(spark, row_count) or spark.sparkContext.defaultParallelism
    )
    partition_id = F.pmod(F.hash(*keys), F.lit(num_partitions))
    rows, key_lookup, subkey_lookup = (
        df.withColumn("slot", partition_id).repartitionById(
            num_partitions, F.col("slot")
        )
        for df in (rows, key_lookup, subkey_lookup)
    )
    rows = rows.join(subkey_lookup.hint("merge"), ["slot", *keys, subkey])
    return rows.join(key_lookup.hint("merge"), ["slot", *keys]).drop("slot")
