"""Test URL rules on hand-computed cases and character n-gram models against a reference."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from buycast.llm import queries
from buycast.llm.frames import MaterializedTable
from buycast.llm.urls import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    generate_words,
)
from tests.support import physical_plan

# Synthetic URLs, each with its expected host, path and matching rule.
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/de/",
        "www.example.org",
        "/es/1",
        "example.org/es/",
    ),
    ("http://example.org/en/17#top", "example.org", "/en/17", "example.org/en/1"),
    ("http://example.org/EN/17", "example.org", "/EN/17", "org/"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
    ("http://example.org", "example.org", "", None),
    ("http://example.org?/es/", "example.org", "", None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None),
    ("ftp://com/de/x://org/", "com", "/de/x://org/", "com/de/"),
    ("://É.example.com/fr/a\nb😀", "É.example.com", "/fr/a\nb😀", "com/fr/"),
    ("http://examplecom/fr/", "examplecom", "/fr/", None),
    ("http://example.net/" + "ab" * 50_000, "example.net", "/" + "ab" * 50_000, None),
    ("example.org/es/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (None, "", "", None),
]


def make_pages(spark, urls, **options):
    return make_documents(spark, urls, **options).withColumnRenamed("text", "url")


def test_url_parsing_and_rule_matching_handle_edge_cases(spark):
    classified_df = classify_urls(
        make_pages(spark, [case[0] for case in CASES], clashing=True), queries.URL_RULES
    )
    rows = collect_sorted_by_id(classified_df)
    assert [
        (row["url"], row["host"], row["path"], row["rule"]) for row in rows
    ] == CASES
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    for row in rows:
        predicted = ALLOW if row["accept_probability"] >= 0.5 else BLOCK
        assert row["verdict"] == verdicts.get(row["rule"], predicted)
    assert_extra_columns_preserved(classified_df)


def test_allows_all_urls_without_training_examples(spark):
    (row,) = classify_urls(make_pages(spark, ["http://example.net/"]), []).collect()
    assert (row.verdict, row.accept_probability) == (ALLOW, 0.5)
    assert classify_urls(make_pages(spark, []), [UrlRule(BLOCK, "net")]).isEmpty()


def log_likelihood(training_urls, url, order):
    def extract_ngrams(text):
        padded = "\x02" * (order - 1) + text + "\x03"
        return [padded[i : i + order] for i in range(len(text) + 1)]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for text in training_urls for ngram in extract_ngrams(text)):
        for start in range(order):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    def smoothed_prob(ngram):
        backoff = smoothed_prob(ngram[1:]) if ngram[1:] else 1 / 256
        counts = counts_by_context[ngram[:-1]]
        if counts.total() < 3:
            return backoff
        return (counts[ngram[-1]] + len(counts) * backoff) / (
            counts.total() + len(counts)
        )

    return sum(math.log(smoothed_prob(ngram)) for ngram in extract_ngrams(url)) / (
        len(url) + 1
    )


def test_scores_match_smoothed_log_ratio_and_classify_unseen_urls(spark):
    templates = (
        "https://{}.example.edu/papers/{}",
        "http://win-{}.example.biz/casino?id={}",
    )
    urls = [
        templates[n % 2].format(name, n)
        for n, name in enumerate(generate_words(1, 400))
    ]
    rows = make_pages(spark, urls).selectExpr(
        "*", "IF(doc_id < 300, doc_id % 2 = 0, NULL) AS accepted"
    )
    scores = UrlModel.fit(rows, order=4).score(rows)
    rows = rows.withColumns(
        {"key": F.md5("url"), "fold": F.expr("pmod(xxhash64(url), 5)")}
    )
    rows = collect_sorted_by_id(scores.onto(rows, "key"))
    accepted, rejected = (
        [row["url"] for row in rows[offset:300:2] if row["fold"]] for offset in (0, 1)
    )
    for row in rows[300:310]:
        expected = log_likelihood(accepted, row["url"], 4) - log_likelihood(
            rejected, row["url"], 4
        )
        assert row["log_ratio"] == pytest.approx(expected, abs=1e-5)
    assert [row["accept_probability"] > 0.5 for row in rows[300:]] == [True, False] * 50


def test_query_classifies_all_pages_without_python_udfs(spark, medium_dir, monkeypatch):
    plans, materialize = [], MaterializedTable.of

    def record_plan(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(MaterializedTable, "of", record_plan)
    classified_df = queries.url_verdicts(spark, medium_dir)
    assert not re.search(
        "Python|Pandas|Arrow", "".join(plans) + physical_plan(classified_df)
    )
    rows = classified_df.toPandas()
    assert len(rows) == queries.read_table(spark, medium_dir, "pages").count()
    matched = rows.dropna(subset="rule")
    assert (
        (matched.accept_probability >= 0.5) == (matched.verdict == ALLOW)
    ).mean() >= 0.9
