"""Small test corpora and brute-force reference implementations. All text is synthetic."""

import random
import re
import string
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' internal or output columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "result",
    "found",
    "score",
    "salt",
    "n_words",
    "spans",
    "a.b",
    "c `d`",
)


def generate_words(seed, count):
    """Generate `count` random words. Different seeds produce effectively disjoint words."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(count)]


def replace_words(words, *positions, mark="x"):
    """Return a copy of `words` with placeholders at the given positions."""
    return [
        f"{mark}{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def edge_case_texts():
    """Return edge-case texts: null, blank, non-ASCII, very long and duplicated."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "123 ... !!!",
        "one",
        "ONE",
        "a\x00b \x1f c\xa0d É é 区 😀\r\nlast\n",
        "z" * 200_000,
        " ".join(generate_words("long", 60_000)),
        "the same row twice",
        "the same row twice",
    ]


def make_documents(spark, texts, ids=None, clashing=False, partitions=3):
    """Create a DataFrame of `doc_id` and `text`, adding `CONFLICTING_COLUMNS` if `clashing`."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs_df = spark.createDataFrame(table).repartition(partitions)
    return (
        docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
        if clashing
        else docs_df
    )


def collect_sorted_by_id(df, key="doc_id"):
    """Collect a DataFrame's rows as dictionaries, sorted by `key` with nulls last."""
    return df.toArrow().sort_by(key).to_pylist()


def assert_extra_columns_preserved(df, *overwritten):
    """Assert that column names are unique and only the `overwritten` extra columns changed."""
    assert len(set(df.columns)) == len(df.columns)
    row = df.limit(1).toArrow().to_pylist()[0]
    assert [name for name in CONFLICTING_COLUMNS if row[name] != name] == list(
        overwritten
    )


def split_on_whitespace(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return split_on_whitespace((text or "").translate(_LOWER))


def alphanumeric_words(text):
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(words, width):
    """Return all sliding windows of `width` words."""
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingle_set(words):
    """Return the distinct five-word shingles. Shorter non-empty input forms a single shingle."""
    return set(windows(words, min(len(words), 5))) if words else set()


def reference_connected_components(num_nodes, edges):
    """Return the smallest node ID in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def brute_force_jaccard_clusters(sets):
    """Return the connected components at Jaccard similarity >= 0.75 by comparing all pairs."""
    pairs = combinations(enumerate(sets), 2)
    edges = (
        (i, j) for (i, a), (j, b) in pairs if a and 4 * len(a & b) >= 3 * len(a | b)
    )
    return reference_connected_components(len(sets), edges)
