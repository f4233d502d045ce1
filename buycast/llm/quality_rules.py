"""Quality filtering by weak supervision, with rule accuracies estimated from unlabelled data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The driver collects one row per combination of votes, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12
# Prior pseudo-counts of correct and total votes for each rule and class.
PRIOR_RIGHT, PRIOR_VOTES = 3.5, 5.0
TOLERANCE = 1e-9
MAX_ITERATIONS = 5_000

BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Rule:
    """A labelling function made of two SQL predicates on text signals. Abstains if neither holds."""

    name: str
    good: str
    bad: str

    @classmethod
    def share(
        cls,
        name: str,
        numerator: str,
        denominator: str,
        good_max: float,
        bad_above: float,
    ) -> Rule:
        """Create a rule that votes good for a ratio <= `good_max` and bad for one > `bad_above`."""
        ratio = f"try_divide({numerator}, {denominator})"
        return cls(name, f"{ratio} <= {good_max}", f"{ratio} > {bad_above}")

    def vote(self) -> Column:
        """Return 1 for a good text, -1 for a bad one, or 0 to abstain."""
        return (
            F.when(F.expr(self.bad), -1)
            .when(F.expr(self.good), 1)
            .otherwise(0)
            .cast("byte")
        )


RULES = (
    Rule("length", "n_words >= 50", "n_words < 10"),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words) BETWEEN 3 AND 10",
        "try_divide(word_chars, n_words) NOT BETWEEN 2 AND 14",
    ),
    Rule.share("symbols", "n_symbols", "n_words", 0.05, 0.1),
    Rule.share("exclamation", "n_exclaims", "n_words", 0.05, 0.3),
    Rule.share("capitals", "n_capitals", "n_letters", 0.15, 0.5),
    Rule.share("digits", "n_digits", "word_chars", 0.1, 0.3),
    Rule.share("non_letters", "word_chars - n_letters", "word_chars", 0.1, 0.25),
    Rule.share("letterless_words", "n_letterless_words", "n_words", 0.1, 0.2),
    Rule.share("top_word", "n_top_word - 1", "n_words", 0.12, 0.25),
    Rule.share("reused_words", "n_words - n_distinct_words", "n_words", 0.6, 0.85),
    Rule.share("repeated_windows", "n_repeat_words", "n_words", 0.1, 0.2),
    Rule.share("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.3),
)


@dataclass(frozen=True)
class LabelModel:
    """A naive Bayes label model with a class prior and per-rule accuracies on good and bad texts.

    Assumes votes are conditionally independent given the class and abstentions are uninformative.
    """

    rules: tuple[Rule, ...]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
        """Estimate the accuracies from all rows of `text_signals` by expectation-maximisation.

        Rows with the same votes are equivalent to the model, so one aggregation counts the vote
        combinations and EM iterates on those counts. Empty input returns the priors.
        """
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(
                f"between 1 and {MAX_RULES} rules can vote, not {len(rules)}"
            )
        votes = signals.select(
            *(rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules))
        )
        vote_counts = votes.groupBy(*votes.columns).count().toArrow()
        vote_counts = np.column_stack(
            vote_counts.sort_by([(name, "ascending") for name in votes.columns])
        )
        voted_good = vote_counts[:, :-1] > 0
        voted_bad = vote_counts[:, :-1] < 0
        counts = vote_counts[:, -1]
        # Initialise with a soft AND of the rules: each bad vote halves the probability of good.
        posterior = 0.5 ** voted_bad.sum(axis=1)
        for _ in range(MAX_ITERATIONS):
            n_good = counts * posterior
            n_bad = counts * (1 - posterior)
            model = cls(
                tuple(rules),
                (n_good.sum() + 1) / (counts.sum() + 2),
                (n_good @ voted_good + PRIOR_RIGHT)
                / (n_good @ (voted_good | voted_bad) + PRIOR_VOTES),
                (n_bad @ voted_bad + PRIOR_RIGHT)
                / (n_bad @ (voted_good | voted_bad) + PRIOR_VOTES),
            )
            prior, good_weights, bad_weights = model._log_odds()
            previous = posterior
            posterior = 1 / (
                1
                + np.exp(-(prior + voted_good @ good_weights + voted_bad @ bad_weights))
            )
            if np.abs(posterior - previous).max(initial=0) < TOLERANCE:
                break
        return model

    def judge(self, signals: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add or replace the columns `base_failed`, `kept` and `quality_probability`.

        A text is kept if its posterior probability of being good is at least `min_probability`,
        unless it fails the base check: fewer than 10 words (including null and empty texts), or
        over 20% of its words in repeated windows. Duplicate rows are preserved, and each counts
        in `fit`.
        """
        prior, good_weights, bad_weights = self._log_odds()
        log_odds = F.lit(float(prior))
        for rule, good_weight, bad_weight in zip(
            self.rules, good_weights.tolist(), bad_weights.tolist()
        ):
            log_odds += F.lit([bad_weight, 0.0, good_weight])[rule.vote() + 1]
        probability = 1 / (1 + F.exp(-log_odds))
        base_failed = F.expr(BASE_FAILED)
        return signals.withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & (probability >= min_probability),
                "quality_probability": probability,
            }
        )

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of a good text and each rule's good and bad vote weights."""
        return (
            np.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )
