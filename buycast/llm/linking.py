"""Find connected components of similar sets from LSH buckets, handling skew without losing edges.

Small buckets are compared pairwise. Large buckets with the same hub (smallest set) are merged, and
their members are compared with that hub. This resolves a cluster of duplicates in linear time,
however many bands it spans. Merged buckets that still have multiple components get an exact pass:
an upper bound on overlap prunes most members, and the rest are compared in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buycast.llm.arrays import parent_indices
from buycast.llm.components import EDGE_SCHEMA, connected_components, star_edges
from buycast.llm.frames import MaterializedTable
from buycast.operators.joins import shuffle_join
from buycast.sources.workspace import checkpoint_rows

MAX_SMALL_BUCKET_SIZE = 8
ROWS_PER_SALT = 256
# A tile holds two blocks. A set's weight is its size plus a constant, bounding the sets per block.
BLOCK_WEIGHT = 2**17
SET_WEIGHT = 2**9
TILE_COLUMNS = 2**11

_TILE_KEYS = "hub", "low", "high"
_NODE_PAIRS_SQL = """inline(flatten(transform(nodes, (one, at) ->
    transform(slice(nodes, at + 2, size(nodes)), other -> struct(one, other)))))"""

# The first `outer` blocks hold the members outside the bucket's main component. Each is paired with
# every other block; the main component's blocks are never paired with each other.
_BLOCK_TILES_SQL = """inline(transform(
    array_remove(sequence(0, outer - 1 + if(block < outer, inner, 0)), block),
    met -> named_struct('low', least(block, met), 'high', greatest(block, met))))"""


def similar_components(
    members: DataFrame,
    sets: MaterializedTable,
    min_percent: int,
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> MaterializedTable:
    """Cluster nodes that share a small or merged bucket and meet the Jaccard threshold.

    `members` has distinct rows of `bucket` and `node`; `sets` has `node`, `size` and `shingles`.
    `prefilter` may drop candidate pairs (`one`, `other`) before their sets are joined. Returns the
    output of `connected_components`.
    """
    small_buckets, large_buckets = split_buckets(members, sets.narrowed("node", "size"))
    hub_pairs = large_buckets.rows.where("node != hub").selectExpr(
        "least(node, hub)", "greatest(node, hub)"
    )
    pairs = (
        small_buckets.selectExpr(_NODE_PAIRS_SQL)
        .union(hub_pairs)
        .toDF("one", "other")
        .distinct()
    )
    pairs = checkpoint_rows(pairs)
    if prefilter:
        pairs = checkpoint_rows(prefilter(pairs))

    overlap = F.size(F.array_intersect("one_shingles", "other_shingles")).cast("long")
    is_similar = _is_similar(
        overlap, F.col("one_size") + F.col("other_size"), min_percent
    )
    edges = with_payloads(pairs, sets.rows, "one", "other").where(is_similar)
    components = connected_components(edges.select("one", "other"))
    if not large_buckets.count:
        return components
    extra_edges = _links_within_large_buckets(
        with_component(large_buckets.rows, components), sets, min_percent
    )
    return (
        connected_components(components.rows.union(extra_edges))
        if extra_edges
        else components
    )


def split_buckets(
    members: DataFrame, sizes: MaterializedTable
) -> tuple[DataFrame, MaterializedTable]:
    """Split into small buckets (sorted `nodes`) and large-bucket members (`hub`, `node`, `size`).

    Near-duplicates form almost the same bucket in every band, so large buckets with the same hub
    are merged; nodes that shared a bucket stay together. Until then, members are collected into
    one array per bucket and hash partition. n nodes give about sqrt(n) partitions of sqrt(n) nodes
    each, so no aggregation group has to hold an entire large bucket.
    """
    members = sizes.onto(members, "node")
    partition = F.pmod(F.hash("node"), F.lit(isqrt(sizes.count) + 1)).alias("part")
    # Use the smallest set as the hub: when members share a passage, it has the fewest unique
    # shingles and so matches the most members.
    partitions = members.groupBy("bucket", partition).agg(
        F.collect_list("node").alias("nodes"),
        F.expr("min(struct(size, node)) AS smallest"),
    )
    partitions = checkpoint_rows(partitions)
    nodes_sql = f"sort_array(flatten(collect_list(nodes) FILTER (WHERE size(nodes) <= {MAX_SMALL_BUCKET_SIZE})))"
    buckets = partitions.groupBy("bucket").agg(
        F.expr("min(smallest).node AS hub"),
        F.expr(
            f"if(sum(size(nodes)) <= {MAX_SMALL_BUCKET_SIZE}, {nodes_sql}, NULL) AS nodes"
        ),
    )
    buckets = checkpoint_rows(buckets.where("nodes IS NULL OR size(nodes) > 1"))

    hubs = MaterializedTable.of(buckets.where("nodes IS NULL").select("bucket", "hub"))
    merged = hubs.onto(partitions.drop("smallest"), "bucket").groupBy("hub", "part")
    merged = merged.agg(F.expr("array_distinct(flatten(collect_list(nodes))) AS nodes"))
    large_buckets = sizes.onto(
        merged.select("hub", F.explode("nodes").alias("node")), "node"
    )
    return buckets.where("nodes IS NOT NULL").select("nodes"), MaterializedTable.of(
        large_buckets
    )


def with_payloads(rows: DataFrame, nodes: DataFrame, *endpoints: str) -> DataFrame:
    """Join the wide columns of `nodes` onto each endpoint column of `rows` as `<endpoint>_<name>`.

    Sets and sketches are never broadcast. Skewed join keys, such as a large bucket's hub, are
    salted based on their exact row count. All endpoints reuse one shuffle of `nodes`.
    """
    key_counts = (
        rows.select(F.explode(F.array(*endpoints)).alias("node"))
        .groupBy("node")
        .count()
    )
    hot_keys = key_counts.selectExpr(
        "node", f"int(ceil(count / {ROWS_PER_SALT})) AS salts"
    ).where("salts > 1")
    hot_keys = MaterializedTable.of(hot_keys)
    row_hash = F.hash(*rows.columns)
    if hot_keys.count:
        salt_sql = "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt"
        nodes = hot_keys.onto(nodes, "node", how="left").selectExpr(
            *nodes.columns, salt_sql
        )
    for endpoint in endpoints:
        join_keys = {"node": endpoint} | ({"salt": "salt"} if hot_keys.count else {})
        if hot_keys.count:
            rows = hot_keys.named(endpoint, "salts").onto(rows, endpoint, how="left")
            rows = rows.withColumn(
                "salt", F.pmod(row_hash, F.coalesce("salts", F.lit(1)))
            )
        renamed = nodes.toDF(
            *(join_keys.get(name, f"{endpoint}_{name}") for name in nodes.columns)
        )
        rows = shuffle_join(rows, renamed, list(join_keys.values())).drop(
            "salt", "salts"
        )
    return rows


def with_component(rows: DataFrame, components: MaterializedTable) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node itself."""
    joined = components.onto(rows, "node", how="left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _is_similar[Values: (Column, np.ndarray)](
    overlap: Values, size_sum: Values, min_percent: int
) -> Values:
    """Check whether two sets with the given overlap and sum of sizes meet the Jaccard threshold."""
    return overlap * (100 + min_percent) >= size_sum * min_percent


def _links_within_large_buckets(
    members: DataFrame, sets: MaterializedTable, min_percent: int
) -> DataFrame | None:
    """Return cross-component edges missed by the hub comparisons, or None if there are none."""
    unresolved = _multi_component_buckets(members)
    if not unresolved.count:
        return None
    members = MaterializedTable.of(
        unresolved.narrowed("hub", "least").onto(members, "hub")
    ).rows
    shared_counts = _count_cross_component_shingles(members, sets)
    members = shared_counts.onto(members, "node")
    # Upper bound on similarity: a member shares all its cross-component shingles with the smallest
    # set that could contain them.
    best_case_size_sum = F.col("size") + F.greatest("least", "foreign")
    members = members.where(
        _is_similar(F.col("foreign"), best_case_size_sum, min_percent)
    )
    members = MaterializedTable.of(
        members.select("hub", "node", "size", "component")
    ).rows
    unresolved = _multi_component_buckets(members)
    if not unresolved.count:
        return None

    block_sql = (
        "if(component = main, outer + pmod(hash(node), inner), pmod(hash(node), outer))"
    )
    tiles = unresolved.onto(members, "hub").withColumn("block", F.expr(block_sql))
    tiles = checkpoint_rows(
        tiles.selectExpr("hub", "node", "component", _BLOCK_TILES_SQL)
    )
    tiles = with_payloads(
        tiles, shared_counts.onto(sets.rows, "node", how="semi"), "node"
    )
    tiles = tiles.select(
        *_TILE_KEYS, "component", "node_size", "node_shingles"
    ).groupBy(*_TILE_KEYS)
    edges = MaterializedTable.of(
        tiles.applyInArrow(lambda tile: _tile_links(tile, min_percent), EDGE_SCHEMA)
    )
    return edges.rows if edges.count else None


def _multi_component_buckets(members: DataFrame) -> MaterializedTable:
    """Return the minimum set size, main component and block counts of multi-component buckets."""
    component_stats = members.groupBy("hub", "component").agg(
        F.min("size").alias("least"), F.sum(F.col("size") + SET_WEIGHT).alias("weight")
    )
    bucket_stats = component_stats.groupBy("hub").agg(
        F.min("least").alias("least"),
        F.expr("max(struct(weight, component)).component AS main"),
        F.expr(f"int(ceil(max(weight) / {BLOCK_WEIGHT})) AS inner"),
        F.expr(f"int(ceil((sum(weight) - max(weight)) / {BLOCK_WEIGHT})) AS outer"),
    )
    return MaterializedTable.of(bucket_stats.where("outer > 0"))


def _count_cross_component_shingles(
    members: DataFrame, sets: MaterializedTable
) -> MaterializedTable:
    """Count each member's shingles that also occur in a member of another component."""
    nodes = MaterializedTable.of(members.select("node", "component").distinct())
    shingles = nodes.onto(sets.rows, "node")
    shingles = shingles.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS shared")
    )
    shared = MaterializedTable.of(shingle_flags.where("shared").select("shingle"))
    shared_by_node = shared.onto(shingles, "shingle", how="semi").groupBy("node")
    return MaterializedTable.of(shared_by_node.agg(F.count("*").alias("foreign")))


def _tile_links(tile: pa.Table, min_percent: int) -> pa.Table:
    """Compute a tile's exact overlaps by matrix product and return edges spanning the matches."""
    sizes = tile["node_size"].to_numpy()
    components = tile["component"].to_numpy()
    shingles = pc.list_flatten(tile["node_shingles"]).to_numpy()
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    row_idx = parent_indices(sizes)[is_shared]
    col_idx = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    overlaps = np.zeros((len(sizes), len(sizes)))
    for start in range(0, col_idx.max(initial=-1) + 1, TILE_COLUMNS):
        in_chunk = (col_idx >= start) & (col_idx < start + TILE_COLUMNS)
        incidence = np.zeros(
            (len(sizes), col_idx[in_chunk].max() - start + 1), np.float32
        )
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlaps += incidence @ incidence.T
    is_similar = _is_similar(overlaps, sizes[:, None] + sizes, min_percent)
    src, dst = np.nonzero(is_similar & (components[:, None] < components))
    return pa.table(star_edges(components[src], components[dst]))
