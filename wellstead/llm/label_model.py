"""Estimate the accuracy of labeling rules from their votes, without ground-truth labels.

Implements the Dawid and Skene (1979) model: votes are conditionally independent given a document's
true quality, and each rule has separate accuracies on good and bad documents. Abstentions carry no
information. Expectation-maximization (EM) only needs the document count for each vote pattern, so
a single aggregation is enough for a corpus of any size.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1

# At most 3 ** MAX_RULES vote patterns are collected to the driver.
MAX_RULES = 12

_TOLERANCE = 1e-7


class RuleAccuracy(NamedTuple):
    """A rule's accuracy on good and on bad documents, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return the vote's contribution to the log odds that the document is good."""
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad) if vote == BAD else 0.0


# Priors and their weight as a pseudo-count of documents. A rule rarely rejects good text, but it
# checks for only one defect and therefore accepts a lot of bad text.
_PRIOR_ACCURACY = RuleAccuracy(on_good=0.995, on_bad=0.4)
_PRIOR_GOOD_RATE = 0.8
_PRIOR_WEIGHT = 10


class LabelModel(NamedTuple):
    """Model parameters: the fraction of good documents and the accuracy of each rule."""

    good_share: float
    accuracies: tuple[RuleAccuracy, ...]

    @classmethod
    def fit(cls, votes_df: DataFrame, n_rules: int) -> Self:
        """Fit the model on all rows of ``votes_df``, whose ``votes`` array has one vote per rule."""
        if not 1 <= n_rules <= MAX_RULES:
            raise ValueError(f"There must be from 1 to {MAX_RULES} rules.")
        count_rows = sorted(votes_df.groupBy("votes").count().collect())
        pattern_counts = {tuple(votes): count for votes, count in count_rows}
        model = cls(_PRIOR_GOOD_RATE, (_PRIOR_ACCURACY,) * n_rules)
        while True:
            model, previous = model._improved(pattern_counts), model
            deltas = (
                abs(model.chance(votes) - previous.chance(votes))
                for votes in pattern_counts
            )
            if max(deltas, default=0) < _TOLERANCE:
                return model

    def chance(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        evidence = sum(map(RuleAccuracy.evidence, self.accuracies, votes))
        return 1 / (1 + (1 / self.good_share - 1) * math.exp(-evidence))

    def posterior(self, votes: Column) -> Column:
        """Return ``chance`` as a column expression over an array column of votes."""
        evidence = sum(
            lit([accuracy.evidence(vote) for vote in (BAD, ABSTAIN, GOOD)])[
                votes[rule] - BAD
            ]
            for rule, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + (1 / self.good_share - 1) * exp(-evidence))

    def _improved(self, pattern_counts: Mapping[tuple[int, ...], int]) -> Self:
        """Run one EM step: compute expected class counts, then re-estimate the parameters."""
        good_counts = {
            votes: count * self.chance(votes) for votes, count in pattern_counts.items()
        }
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in pattern_counts.items()
        }

        def estimate_rate(successes: float, trials: float, prior: float) -> float:
            return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

        def estimate_accuracy(
            class_counts: Mapping, rule: int, label: int, prior: float
        ) -> float:
            n_correct = sum(
                count for votes, count in class_counts.items() if votes[rule] == label
            )
            n_votes = sum(
                count for votes, count in class_counts.items() if votes[rule] != ABSTAIN
            )
            return estimate_rate(n_correct, n_votes, prior)

        accuracies = tuple(
            RuleAccuracy(
                estimate_accuracy(good_counts, rule, GOOD, _PRIOR_ACCURACY.on_good),
                estimate_accuracy(bad_counts, rule, BAD, _PRIOR_ACCURACY.on_bad),
            )
            for rule in range(len(self.accuracies))
        )
        good_rate = estimate_rate(
            sum(good_counts.values()), sum(pattern_counts.values()), _PRIOR_GOOD_RATE
        )
        return type(self)(good_rate, accuracies)
