"""Rule-based URL filtering with a character n-gram fallback.

URLs that match a rule are used to train two character models, which classify the remaining URLs.
Only native DataFrame operations are used, so no Python runs on the executors.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buycast.llm.frames import MaterializedTable, nest_columns, unnest_columns

ALLOW, BLOCK = "allow", "block"
CLASSES = {"accepted": "accepted", "rejected": "NOT accepted"}
START, END = "\x02", "\x03"
UNSEEN_PROBABILITY = 1 / 256
# Log-ratios are summed as integer multiples of this value, so sums do not depend on row order.
RESOLUTION = 1e-6
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the path prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """Host and path as one text, such as `example.org/es/`."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the host with A-Z lowercased, or an empty string if there is none.

    The host runs from the first `://` to the next `/`, `?` or `#`.
    """
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL has no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return `name` and `verdict` of the longest matching rule, or null. Block rules win ties."""
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.verdict == ALLOW, r.name)):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        fields = F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        best_match = best_match.when(matches, F.struct(*fields))
    return best_match


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 7,
    min_probability: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Allow or block each URL by rule, falling back to a `UrlModel` trained on the matched URLs.

    Returns `pages` with `host`, `path`, `rule` (null if none matches), `verdict`, `log_ratio` and
    `accept_probability`, overwriting columns of the same name. The model allows a URL if its
    probability is at least `min_probability`. Null URLs are treated as empty strings. Duplicate
    rows are preserved, but URLs are deduplicated for training and scoring. If no rule matches any
    URL, the probability is 0.5.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    df = nest_columns(
        pages, url=url, key=F.md5(url), host=extract_host(url), path=extract_path(url)
    )
    df = df.withColumn(
        "rule", longest_matching_rule(F.col("host"), F.col("path"), rules)
    )
    urls = MaterializedTable.of(
        df.selectExpr("url", f"rule.verdict = '{ALLOW}' AS accepted").distinct()
    ).rows
    scores = UrlModel.fit(urls, order).score(urls)
    predicted = F.when(F.col("accept_probability") >= min_probability, ALLOW).otherwise(
        BLOCK
    )
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule.name"),
        "verdict": F.coalesce("rule.verdict", predicted),
        "log_ratio": F.col("log_ratio"),
        "accept_probability": F.col("accept_probability"),
    }
    return unnest_columns(scores.onto(df, "key"), output_columns)


@dataclass(frozen=True)
class UrlModel:
    """A calibrated classifier built on variable-order Markov models of accepted and rejected URLs.

    Each character is predicted from up to `order - 1` preceding characters. A context's estimate is
    interpolated with that of the next shorter context (Witten-Bell smoothing). Contexts seen fewer
    than `min_context` times in a class are skipped, so the effective order depends on the data.

    Attributes:
        grams: Per-class n-gram counts, where an n-gram is a context and its next character.
        contexts: Per-class counts of each context's occurrences and distinct next characters.
        slope, intercept: Coefficients mapping a mean log-likelihood ratio to acceptance log-odds.
    """

    grams: MaterializedTable
    contexts: MaterializedTable
    order: int
    min_context: int
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, urls: DataFrame, order: int = 7, min_context: int = 3) -> UrlModel:
        """Fit the model on distinct (`url`, `accepted`) rows, ignoring rows where either is null.

        N-grams are counted on 80% of the URLs. The other 20% are held out to calibrate the score,
        using one normal distribution per class with a pooled variance. If the holdout set is
        missing a class, the score is left uncalibrated.
        """
        labelled = urls.dropna(subset=["url", "accepted"])
        is_holdout = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
        full_ngrams = (
            labelled.where(~is_holdout)
            .select("accepted", _explode_ngrams(order))
            .groupBy("gram")
        )
        full_ngrams = full_ngrams.agg(
            *(F.expr(f"count_if({sql}) AS {c}") for c, sql in CLASSES.items())
        )
        ngrams = full_ngrams.select(*CLASSES, _explode_suffixes(order)).groupBy(
            "suffix"
        )
        ngrams = MaterializedTable.of(ngrams.agg(*(F.sum(c).alias(c) for c in CLASSES)))
        contexts = ngrams.rows.groupBy(_context().alias("context")).agg(
            *(F.sum(c).alias(f"{c}_total") for c in CLASSES),
            *(F.expr(f"count_if({c} > 0) AS {c}_kinds") for c in CLASSES),
        )
        contexts = contexts.where(
            f"greatest(accepted_total, rejected_total) >= {min_context}"
        )
        model = cls(ngrams, MaterializedTable.of(contexts), order, min_context)
        return model._calibrated(labelled.where(is_holdout))

    def score(self, urls: DataFrame) -> MaterializedTable:
        """Return the MD5 `key`, `log_ratio` and `accept_probability` of each distinct `url`.

        `log_ratio` is the log-likelihood under the accepted model minus that under the rejected
        model, normalized by URL length.
        """
        probability = 1 / (
            1 + F.exp(-(self.slope * F.col("log_ratio") + self.intercept))
        )
        return MaterializedTable.of(
            self._log_ratios(urls).withColumn("accept_probability", probability)
        )

    def _log_ratios(self, urls: DataFrame, *extra_columns: str) -> DataFrame:
        keyed = urls.select(F.md5("url").alias("key"), "url", *extra_columns)
        ngrams = keyed.select("key", *extra_columns, _explode_ngrams(self.order))
        ratios = MaterializedTable.of(
            self._gram_ratios(ngrams.select("gram").distinct())
        )
        mean = F.sum("ratio") * RESOLUTION / F.count("*")
        return (
            ratios.onto(ngrams, "gram")
            .groupBy("key", *extra_columns)
            .agg(mean.alias("log_ratio"))
        )

    def _gram_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute the accepted/rejected log-ratio for the last character of each distinct n-gram."""
        levels = ngrams.select("gram", _explode_suffixes(self.order)).withColumn(
            "context", _context()
        )
        levels = self.contexts.onto(levels, "context", how="left")
        levels = self.grams.onto(levels, "suffix", how="left")
        count_columns = (
            f"{c}{suffix}" for c in CLASSES for suffix in ("", "_total", "_kinds")
        )
        level = F.struct(F.length("suffix").alias("length"), *count_columns)
        ngram_levels = levels.groupBy("gram").agg(
            F.sort_array(F.collect_list(level)).alias("levels")
        )
        accepted_prob, rejected_prob = (
            f"""aggregate(levels, double({UNSEEN_PROBABILITY}), (shorter, level) -> if(
                level.{c}_total >= {self.min_context},
                (coalesce(level.{c}, 0) + level.{c}_kinds * shorter)
                    / (level.{c}_total + level.{c}_kinds),
                shorter))""" for c in CLASSES
        )
        ratio = f"bigint(rint(ln({accepted_prob} / {rejected_prob}) / {RESOLUTION}))"
        return ngram_levels.selectExpr("gram", f"{ratio} AS ratio")

    def _calibrated(self, holdout: DataFrame) -> UrlModel:
        by_class = self._log_ratios(holdout, "accepted").groupBy("accepted")
        moments = by_class.agg(F.count("*"), F.avg("log_ratio"), F.var_pop("log_ratio"))
        moments = sorted(moments.collect())
        if len(moments) < 2:
            return self
        (_, n_rejected, rejected_mean, rejected_var), (
            _,
            n_accepted,
            accepted_mean,
            accepted_var,
        ) = moments
        pooled_var = (n_rejected * rejected_var + n_accepted * accepted_var) / (
            n_rejected + n_accepted
        )
        slope = max(accepted_mean - rejected_mean, 0) / max(pooled_var, MIN_VARIANCE)
        intercept = (
            math.log(n_accepted / n_rejected)
            - slope * (rejected_mean + accepted_mean) / 2
        )
        return replace(self, slope=round(slope, 6), intercept=round(intercept, 6))


def _explode_ngrams(order: int) -> Column:
    """Explode `url` into padded character n-grams, one per character plus one for the end marker."""
    padded = F.concat(
        F.lit(START * (order - 1)), _ascii_lower(F.col("url")), F.lit(END)
    )
    ngram_pattern = F.lit(f"(?s)(?=(.{{{order}}})).")
    return F.explode(F.regexp_extract_all(padded, ngram_pattern)).alias("gram")


def _explode_suffixes(order: int) -> Column:
    suffixes = (F.substring("gram", -length, length) for length in range(1, order + 1))
    return F.explode(F.array(*suffixes)).alias("suffix")


def _context() -> Column:
    return F.expr("left(suffix, length(suffix) - 1)")
