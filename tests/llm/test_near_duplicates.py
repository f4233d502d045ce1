"""Tests for HyperMinHash accuracy and for near-duplicate grouping against an all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from buycast.llm import hyperminhash, linking, queries, queries_sql
from buycast.llm.banding import Banding, colliding
from buycast.llm.components import connected_components
from buycast.llm.frames import MaterializedTable
from buycast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from buycast.llm.words import LOWERCASE_TABLE, ShingleSets, Words
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    replace_words,
    lowercase_words,
    edge_case_texts,
    generate_words,
    shingle_set,
    brute_force_jaccard_clusters,
    reference_connected_components,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def build_sketches(word_lists):
    words = Words(pa.array([" ".join(words) for words in word_lists]), LOWERCASE_TABLE)
    sets = ShingleSets(words, words.bounds[:-1], words.counts, 1)
    return hyperminhash.sketch(sets), sets.sizes


def make_numbered_words(prefix, start, end):
    return [f"{prefix}-{number}" for number in range(start, end)]


@pytest.mark.parametrize("size", [7, 70, 2_100])
def test_pairs_at_threshold_have_unbiased_estimates_and_share_an_lsh_bucket(size):
    left, left_sizes = build_sketches(
        make_numbered_words(seed, 0, size) for seed in range(200)
    )
    right, right_sizes = build_sketches(
        make_numbered_words(seed, size // 7, size + size // 7) for seed in range(200)
    )
    estimates, _ = hyperminhash.estimate_jaccard(left, right, left_sizes, right_sizes)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    banding = Banding.tuned(hyperminhash.REGISTERS, 0.75, 1e-5)
    left_buckets, right_buckets = (
        banding.buckets(hyperminhash.densify(sketches)) for sketches in (left, right)
    )
    assert (left_buckets == right_buckets).reshape(200, -1).any(axis=1).all()


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers, sizes = build_sketches(
        make_numbered_words(seed, 0, 2_000) for seed in range(200)
    )
    left, right = np.triu_indices(200, 1)
    collisions = ((registers[left] == registers[right]) & (registers[left] > 0)).sum(
        axis=1
    )
    expected = hyperminhash.expected_collisions(sizes[:1], sizes[:1])[0]
    assert collisions.mean() == pytest.approx(expected, rel=0.15)


def test_query_matches_brute_force(spark, medium_dir):
    expected = run_sql(medium_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicates(spark, medium_dir), expected)


def test_grouping_handles_large_clusters_chains_thresholds_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "ROWS_PER_SALT", 16)
    rng = random.Random(3)
    base = generate_words(1, 150)
    passage = generate_words(2, 100)
    chain = generate_words(3, 600)
    word_lists = [
        *(
            replace_words(base, *rng.sample(range(150), rng.randint(2, 4)), mark=n)
            for n in range(150)
        ),
        *(passage + generate_words(100 + n, rng.randint(10, 40)) for n in range(100)),
        *(chain[start : start + 100] for start in range(0, 500, 12)),
        *[generate_words(4, 30)] * 50,
        *(generate_words(5, 104)[:count] for count in (104, 79)),
        *(generate_words(6, 104)[:count] for count in (104, 78)),
        *(generate_words(7, 8)[:count] for count in (8, 7, 4)),
    ]
    texts = [" ".join(words) for words in word_lists] + edge_case_texts()[:8] * 2
    rng.shuffle(texts)
    sets = [shingle_set(lowercase_words(text)) for text in texts]
    groups = enumerate(brute_force_jaccard_clusters(sets))
    expected = [
        (doc_id, len(sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in groups
    ]
    assert (
        collect_sorted_rows(near_duplicate_groups(make_documents(spark, texts)))
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_doc = generate_words(1, 50_000)
    texts = [
        " ".join(long_doc),
        " ".join(replace_words(long_doc, 9)),
        "b",
        "b",
        "c",
        "a",
        None,
        None,
        "b",
        "b",
    ]
    ids = [2**62, -(2**63), 2, 2, 3, 3, 4, 5, None, None]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, texts, ids, clashing=True)
    )
    rows = [
        (row["doc_id"], row["text"]) for row in collect_sorted_by_id(deduplicated_df)
    ]
    assert rows == [(ids[n], texts[n]) for n in (1, 2, 4, 6, 7, 8, 9)]
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_finds_edges_between_non_hub_nodes_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", 8 * linking.SET_WEIGHT)
    monkeypatch.setattr(linking, "ROWS_PER_SALT", 4)
    starts = random.Random(4).sample(range(300), 90)
    sets = [{-1}, *({*range(start, start + 40)} for start in starts)]
    columns = {"node": range(91), "size": map(len, sets), "shingles": map(sorted, sets)}
    sets_df = spark.createDataFrame(
        pa.table({name: list(column) for name, column in columns.items()})
    )
    members_df = sets_df.selectExpr("0L AS bucket", "node")
    actual = collect_sorted_rows(
        linking.similar_components(members_df, MaterializedTable.of(sets_df), 75).rows
    )
    assert actual == [
        (node, root)
        for node, root in enumerate(brute_force_jaccard_clusters(sets))
        if node != root
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_merges_large_buckets_with_same_hub_without_losing_members(spark):
    buckets = [[7, *range(10 + band, 200)] for band in range(20)]
    buckets += [[*range(195, 204)], [*range(300, 308)], [400]]
    members = [(bucket, node) for bucket, nodes in enumerate(buckets) for node in nodes]
    members = spark.createDataFrame(
        pa.table(dict(zip(("bucket", "node"), zip(*members))))
    )
    sizes = MaterializedTable.of(
        spark.range(401).selectExpr("id AS node", "id + 1 AS size")
    )
    small_buckets, large_buckets = linking.split_buckets(members, sizes)
    assert collect_sorted_rows(small_buckets) == [([*range(300, 308)],)]
    nodes_by_hub = {7: [7, *range(10, 200)], 195: range(195, 204)}
    assert collect_sorted_rows(large_buckets.rows) == [
        (hub, n, n + 1) for hub in nodes_by_hub for n in nodes_by_hub[hub]
    ]


@pytest.mark.usefixtures("without_coalescing")
def test_connected_components_handles_long_paths_and_stars_across_partitions(spark):
    shuffled = random.Random(5).sample(range(300, 1_500), 1_200)
    edges = [(node, node + 1) for node in range(299)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(2_999, node) for node in range(1_500, 2_999, 2)] + [(7, 7), (1, 0)]
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", map(list, zip(*edges))))))
    actual = collect_sorted_rows(connected_components(edges_df).rows)
    roots = enumerate(reference_connected_components(3_000, edges))
    assert actual == [(node, root) for node, root in roots if node != root]


@pytest.mark.usefixtures("without_coalescing")
def test_skewed_bucket_is_spread_across_partitions(spark):
    entries_df = spark.range(30_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, -1, id % 29000) AS bucket", "id", "'' AS text"
    )
    collisions_df = colliding(
        entries_df,
        lambda batch: batch.select([0, 1]).to_pydict(),
        "bucket long, id long",
    )
    shared_buckets_df = entries_df.groupBy("bucket").count().where("count > 1")
    assert collect_sorted_rows(collisions_df) == collect_sorted_rows(
        entries_df.join(shared_buckets_df, "bucket", "semi").drop("text")
    )
    partition_sizes_df = (
        collisions_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 2_000
