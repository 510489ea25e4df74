"""A text quality classifier trained with positive-unlabelled (PU) learning.

It is a linear model over surface statistics that minimises the non-negative risk of Kiryo et al.
(2017). With no negative (low-quality) examples, the negative risk is estimated as the risk on
unlabelled text minus the contribution of its positives. The positive fraction, or class prior, is
found from the scores of the whole corpus by best-bin estimation (Garg et al., 2021), alternating
with training.

The risk covers all unlabelled text. A sample only proposes steps, as a surrogate whose value and
gradient are corrected by one aggregation over the corpus per step (Jordan et al., 2019). Every
model used to estimate the prior is fitted this way, including the first: once the prior counts
low-quality text as positive, that text adds nothing to the risk and later training would miss it.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
    width_bucket,
)

from wellstead.llm.arrays import (
    HASH_MULTIPLIER,
    Words,
    segment_unique,
    flatten_list_array,
    is_word_byte,
    matrix_to_list_array,
    hash_spans,
    segment_sums,
    texts_to_byte_array,
    split_text_batches,
)
from wellstead.llm.corpus import bounded_sample, select_texts
from wellstead.llm.descent import minimize_with_adam, sigmoid
from wellstead.operators.joins import semi_join
from wellstead.runtime import (
    checkpoint_as_table,
    checkpoint_with_count,
    checkpoint_with_metrics,
    scratch_tables,
)

# The relative frequency of each byte class in a text is a feature.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*<>|~^",
    b"\"'()+-/=@[\\]_`{}",
)
N_FEATURES = len(_BYTE_CLASSES) + 7

# The prior has converged when an estimate is this close to one already used for training.
_PRIOR_TOLERANCE = 0.002
# Training stops when the predicted reduction in risk is below this value.
_MIN_IMPROVEMENT = 1e-4
_BINS, _WIDEST_MARGIN = 1200, 30


class QualityModel(NamedTuple):
    """A linear model of the log odds that a text is good, with the estimated class prior."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1 for its whole text.

        Null texts and texts without words score 0. Identical texts get identical scores.
        """
        return self.score_features(extract_surface_features(docs))

    def score_features(self, features: DataFrame) -> DataFrame:
        """Like ``score``, but takes the output of ``extract_surface_features``."""
        prob = when(col("has_words"), 1 / (1 + exp(-self.margin))).otherwise(0.0)
        return features.select("doc_id", prob.alias("score"))

    @property
    def margin(self) -> Column:
        terms = (col("features")[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, lit(self.bias))


class TrainingResult(NamedTuple):
    """A trained model and its scores for the training corpus."""

    model: QualityModel
    scores: DataFrame


def train_quality_model(
    docs: DataFrame, trusted: DataFrame, max_examples: int = 20_000
) -> TrainingResult:
    """Train with documents whose ``doc_id`` is in ``trusted`` as positives, ``docs`` as unlabelled.

    The risk covers at most ``max_examples`` trusted texts and all unlabelled ones; the prior is
    estimated from both sets in full. Texts without words and null or duplicate trusted ids are
    ignored. Without a trusted text, every text with words scores 0.5. The texts are read once.
    """
    features, n_unlabelled = checkpoint_with_metrics(
        extract_surface_features(docs), count_if("has_words"), save=checkpoint_as_table
    )
    unlabelled = features.filter("has_words")
    with scratch_tables(docs.sparkSession) as checkpoint:
        trusted_ids = trusted.select(col("doc_id").cast("bigint"))
        positives, n_positives = checkpoint_with_count(
            semi_join(unlabelled, trusted_ids, "doc_id"), checkpoint
        )
        model = QualityModel((0.0,) * N_FEATURES, 0.0, 0.5)
        if n_positives:
            samples = _sample(positives, max_examples, n_positives), _sample(
                unlabelled, max_examples, n_unlabelled
            )
            risk = Risk(*samples, unlabelled)
            model = _fit_quality_model(risk, positives, unlabelled)
    return TrainingResult(model, model.score_features(features))


def _fit_quality_model(
    risk: "Risk", positives: DataFrame, unlabelled: DataFrame
) -> QualityModel:
    """Alternate prior estimation and training on the whole corpus until the prior converges."""
    weights, priors = risk.tell_apart(), []
    while True:
        prior = _estimate_prior(positives, unlabelled, risk.model(weights).margin)
        if any(abs(prior - previous) <= _PRIOR_TOLERANCE for previous in priors):
            return risk.model(weights, priors[-1])
        weights = risk.minimise(weights, prior)
        priors.append(prior)


def extract_surface_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``has_words`` flag and ``features`` vector."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            has_words, features = _compute_text_statistics(batch["text"])
            columns = [batch["doc_id"], has_words, matrix_to_list_array(features)]
            yield pa.record_batch(columns, names=["doc_id", "has_words", "features"])

    ddl = "doc_id bigint, has_words boolean, features array<float>"
    return select_texts(docs).mapInArrow(featurise, ddl)


def _compute_text_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a ``has_words`` mask and a matrix of byte class, word and repetition ratios.

    A square root transform spreads out the small ratios.
    """
    data, offsets = texts_to_byte_array(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES, 1):
        class_lookup[list(members)] = class_id
    classes = class_lookup.take(data)
    positions = np.flatnonzero(classes > 0)
    classes, class_offsets = classes[positions], positions.searchsorted(offsets)
    byte_counts = [
        segment_sums(classes == class_id + 1, class_offsets)
        for class_id in range(len(_BYTE_CLASSES))
    ]

    words = Words.find(is_word_byte(data), offsets)
    n_words = np.diff(words.bounds)
    hashes = hash_spans(data, words.starts, words.lengths)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][n_words > 0]] = 0
    n_distinct, n_distinct_bigrams = (
        np.diff(segment_unique(values, words.bounds)[1])
        for values in (hashes, prev_hashes * HASH_MULTIPLIER + hashes)
    )
    flags = (
        hashes == prev_hashes,
        words.lengths == 1,
        words.lengths <= 3,
        words.lengths > 20,
    )
    word_counts = [segment_sums(flag, words.bounds) for flag in flags]
    word_counts.append(n_words - n_distinct_bigrams)
    features = [
        *np.sqrt(byte_counts / np.diff(offsets)),
        *np.sqrt(word_counts / (n_words + 1)),
        n_words / np.diff(offsets),
        np.log(n_distinct + 2) / np.log(n_words + 2),
    ]
    return n_words > 0, np.column_stack(features).astype(np.float32)


def _sample(features: DataFrame, max_rows: int, n_rows: int) -> np.ndarray:
    sampled = bounded_sample(features, struct("doc_id", "features"), max_rows, n_rows)
    values, _ = flatten_list_array(sampled.select("features").toArrow()["features"])
    return values.reshape(-1, N_FEATURES).astype(np.float64)


def _sigmoid_loss_and_gradient(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the mean sigmoid loss with ``rows`` labelled negative, followed by its gradient."""
    probs = sigmoid(rows @ weights)
    return np.append(probs.mean(), rows.T @ (probs * (1 - probs)) / len(rows))


def _logistic_loss_and_gradient(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the mean logistic loss with ``rows`` labelled negative, followed by its gradient."""
    margins = rows @ weights
    return np.append(
        np.logaddexp(0, margins).mean(), rows.T @ sigmoid(margins) / len(rows)
    )


class _Objective(NamedTuple):
    """A training objective whose unlabelled loss can be evaluated on a sample or the corpus.

    ``total`` computes the full objective from the weights and that loss.
    """

    on_sample: Callable[[np.ndarray], np.ndarray]
    on_corpus: Callable[[np.ndarray], np.ndarray]
    total: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def minimise(self, weights: np.ndarray) -> np.ndarray:
        """Take steps validated on the whole corpus, increasing damping after each rejected step."""
        corpus_loss = self.on_corpus(weights)
        damping = 1e-3
        while True:
            proposed, predicted = self._propose(weights, corpus_loss, damping)
            current = self.total(weights, corpus_loss)[0]
            if current - predicted < _MIN_IMPROVEMENT:
                return weights
            proposed_loss = self.on_corpus(proposed)
            if (
                current - self.total(proposed, proposed_loss)[0]
                >= (current - predicted) / 4
            ):
                weights, corpus_loss = proposed, proposed_loss
            else:
                damping *= 4

    def _propose(
        self, start: np.ndarray, corpus_loss: np.ndarray, damping: float
    ) -> tuple[np.ndarray, float]:
        """Return proposed weights near ``start`` and their predicted objective value.

        ``corpus_loss`` holds the exact loss and gradient at ``start``.
        """
        correction = corpus_loss - self.on_sample(start)

        def surrogate(weights: np.ndarray) -> np.ndarray:
            loss = self.on_sample(weights) + correction
            loss[0] += correction[1:] @ (weights - start)
            return self.total(weights, loss)

        def gradient(weights: np.ndarray) -> np.ndarray:
            return surrogate(weights)[1:] + damping * (weights - start)

        proposed = minimize_with_adam(gradient, start, steps=100, rate=0.05)
        return proposed, surrogate(proposed)[0]


class Risk:
    """The non-negative PU risk over standardised features, with the bias as the last weight.

    ``positives`` holds the features of trusted texts, and ``sample`` those of a ``corpus`` sample.
    """

    def __init__(self, positives: np.ndarray, sample: np.ndarray, corpus: DataFrame):
        self._corpus = corpus
        self._columns = [col("features")[i] for i in range(N_FEATURES)]
        moments = corpus.agg(
            *map(avg, self._columns), *map(stddev_pop, self._columns)
        ).first()
        self._centre, stddev = np.reshape(moments, (2, N_FEATURES))
        self._scale = stddev + 0.1
        self._good, self._sample = (
            np.c_[(rows - self._centre) / self._scale, np.ones(len(rows))]
            for rows in (positives, sample)
        )
        self._decay = np.append(np.full(N_FEATURES, 2e-4 + 0.5 / len(positives)), 0)

        def gradient(weights: np.ndarray) -> np.ndarray:
            return self._contrast(
                weights, _logistic_loss_and_gradient(self._sample, weights)
            )[1:]

        self.first_guess = minimize_with_adam(
            gradient, np.zeros(N_FEATURES + 1), steps=100, rate=0.05
        )

    def model(self, weights: np.ndarray, prior: float = 0.5) -> QualityModel:
        """Build a model with ``weights`` rescaled for the raw, unstandardised features."""
        coefs = weights[:-1] / self._scale
        return QualityModel(
            tuple(coefs.tolist()), float(weights[-1] - coefs @ self._centre), prior
        )

    def of(self, weights: np.ndarray, prior: float) -> float:
        """Evaluate the risk on the whole corpus."""
        return self._risk(weights, prior, self._accepted_in_corpus(weights))[0]

    def minimise_on_sample(self, prior: float) -> np.ndarray:
        """Fit initial weights on the sample, without scanning the corpus."""

        def gradient(weights: np.ndarray) -> np.ndarray:
            return self._risk(
                weights, prior, _sigmoid_loss_and_gradient(self._sample, weights)
            )[1:]

        return minimize_with_adam(gradient, self.first_guess, steps=300, rate=0.2)

    def tell_apart(self) -> np.ndarray:
        """Fit positive-versus-unlabelled weights on the whole corpus; no class prior is needed."""
        on_sample = partial(_logistic_loss_and_gradient, self._sample)
        objective = _Objective(on_sample, self._admitted_in_corpus, self._contrast)
        return objective.minimise(self.first_guess)

    def minimise(self, weights: np.ndarray, prior: float) -> np.ndarray:
        """Minimise the risk on the whole corpus, starting from ``weights``."""

        def total_risk(weights: np.ndarray, unlabelled_loss: np.ndarray) -> np.ndarray:
            return self._risk(weights, prior, unlabelled_loss)

        on_sample = partial(_sigmoid_loss_and_gradient, self._sample)
        return _Objective(on_sample, self._accepted_in_corpus, total_risk).minimise(
            weights
        )

    def _risk(
        self, weights: np.ndarray, prior: float, unlabelled_loss: np.ndarray
    ) -> np.ndarray:
        """Return the risk followed by its gradient, given the unlabelled loss and its gradient."""
        positive_term = prior * _sigmoid_loss_and_gradient(self._good, weights)
        # Non-negative correction: clamp the estimated negative-class risk at zero.
        negative_risk = (unlabelled_loss - positive_term) * (
            unlabelled_loss[0] >= positive_term[0]
        )
        prior_and_penalty = np.append(
            prior + self._decay @ weights**2 / 2, self._decay * weights
        )
        return negative_risk - positive_term + prior_and_penalty

    def _contrast(self, weights: np.ndarray, unlabelled_loss: np.ndarray) -> np.ndarray:
        """Like ``_risk``, but for the positive-versus-unlabelled logistic objective."""
        positive_loss = _logistic_loss_and_gradient(-self._good, weights)
        decay = 0.05 * (self._decay > 0)
        return (
            unlabelled_loss
            + positive_loss
            + np.append(decay @ weights**2 / 2, decay * weights)
        )

    def _accepted_in_corpus(self, weights: np.ndarray) -> np.ndarray:
        """Compute the mean sigmoid loss and its gradient over the whole corpus."""
        prob = col("chance")
        return self._in_corpus(weights, prob, prob * (1 - prob))

    def _admitted_in_corpus(self, weights: np.ndarray) -> np.ndarray:
        """Compute the mean logistic loss and its gradient over the whole corpus."""
        row_loss = greatest("margin", lit(0.0)) + log1p(exp(-F.abs("margin")))
        return self._in_corpus(weights, row_loss, col("chance"))

    def _in_corpus(
        self, weights: np.ndarray, row_loss: Column, derivative: Column
    ) -> np.ndarray:
        """Aggregate the mean loss and its gradient, given its ``derivative`` w.r.t. the margin."""
        scored = self._corpus.withColumn("margin", self.model(weights).margin)
        scored = scored.withColumn("chance", 1 / (1 + exp(-col("margin"))))
        means = (avg(derivative * column) for column in self._columns)
        loss, bias_grad, *weight_grads = scored.agg(
            avg(row_loss), avg(derivative), *means
        ).first()
        return np.r_[
            loss, (weight_grads - bias_grad * self._centre) / self._scale, bias_grad
        ]


def _estimate_prior(
    positives: DataFrame, unlabelled: DataFrame, margin: Column
) -> float:
    """Estimate the class prior by best-bin estimation.

    Above a score threshold that only positives reach, the ratio of the unlabelled fraction to the
    positive fraction equals the prior. The threshold minimises that ratio's upper confidence bound.
    """
    bucket = width_bucket(margin, lit(_WIDEST_MARGIN), lit(-_WIDEST_MARGIN), _BINS)
    binned = positives.select(lit(0), bucket).union(unlabelled.select(lit(1), bucket))
    counts = np.zeros((2, _BINS + 2))
    for side, bin_id, count in (
        binned.toDF("side", "bin").groupBy("side", "bin").count().collect()
    ):
        counts[side, bin_id] = count
    totals = counts.sum(axis=1)
    positive_tail, unlabelled_tail = counts.cumsum(axis=1) / totals[:, None]
    error_bound = np.sqrt(math.log(40) / (2 * totals)).sum()
    best_bin = np.argmax(positive_tail / (unlabelled_tail + error_bound))
    return min(float(unlabelled_tail[best_bin] / positive_tail[best_bin]), 1.0)
