"""A toxicity classifier trained to be invariant to the identity groups a text mentions.

The model is a logistic regression over words and word prefixes, trained with counterfactual logit
pairing (Garg et al., 2019): each labelled text that mentions a group is paired with copies that
mention other groups in the same category, and any difference between their logits is penalized.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, ln, when, xxhash64

from wellstead.llm.arrays import (
    Words,
    segment_unique,
    sliding_uint64,
    flatten_list_array,
    to_list_array,
    mix_hash64,
    hash_spans,
    texts_to_byte_array,
    split_text_batches,
)
from wellstead.llm.corpus import bounded_sample, deduplicate_labels, select_texts
from wellstead.llm.descent import minimize_with_adam, sigmoid
from wellstead.runtime import CheckpointFn, checkpoint_with_count, scratch_tables

# Identity terms by category. Terms in the same tuple are grammatically interchangeable.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "heterosexual"),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "european",
        "latino",
        "mexican",
        "white",
    ),
    ("africans", "americans", "arabs", "asians", "europeans", "immigrants", "mexicans"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
)

_PREFIX_BYTES = range(4, 9)
_NUM_COUNTERFACTUALS = 3
# Minimum log-likelihood ratio for a term's association with toxic texts to count as significant.
_MIN_EVIDENCE = 4
_FILTER_MASK = (1 << 18) - 1
_EXAMPLE_DDL = (
    "example long, variant long, label int, columns array<long>, values array<double>"
)


class _SparseFeatures(NamedTuple):
    """A sparse matrix in COO format, with one row per text and one column per term."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, self.n_rows)


class ToxicityModel(NamedTuple):
    """A trained model: the sorted hashes of the selected terms, their weights and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1 for its full text.

        Null and empty texts get the same score as a text with none of the selected terms.
        Identical texts get identical scores.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                logits = (
                    _build_term_features(batch["text"], self.terms).times(self.weights)
                    + self.bias
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": sigmoid(logits)}
                )

        return select_texts(docs).mapInArrow(
            score_batches, "doc_id bigint, score double"
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    pairing_penalty: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 20_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Samples at most ``max_examples`` texts and fits weights for the ``max_terms`` most informative
    terms. Null texts and labels are ignored. Texts are deduplicated and labelled toxic if any of
    their labels is toxic. If either class has no examples, every text gets the same score.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        examples = _sample_examples(
            docs, deduplicate_labels(labels, "toxic"), max_examples, checkpoint
        )
        terms = _select_informative_terms(examples, max_terms)

        def featurize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _featurize_examples(batch, terms, identity_terms)
                for batch in split_text_batches(batches)
            )

        feature_table = examples.mapInArrow(featurize_batches, _EXAMPLE_DDL).toArrow()
    sort_keys = [("example", "ascending"), ("variant", "ascending")]
    weights = _fit_weights(
        feature_table.sort_by(sort_keys), len(terms), pairing_penalty
    )
    return ToxicityModel(terms, weights[:-1], float(weights[-1]))


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> list[str]:
    """Return copies of ``text`` with each identity term replaced by another from its category."""
    category_by_term = {
        term.lower(): category
        for category in identity_terms
        if len(category) > 1
        for term in category
    }
    tokens = re.split(r"(\w+)", text)
    mentions = [
        (i, token.lower())
        for i, token in enumerate(tokens)
        if token.lower() in category_by_term
    ]
    base_seed = zlib.crc32(text.encode())
    counterfactuals = []
    for seed in range(base_seed, base_seed + _NUM_COUNTERFACTUALS * bool(mentions)):
        for i, term in mentions:
            replacements = [
                other for other in category_by_term[term] if other.lower() != term
            ]
            tokens[i] = replacements[seed % len(replacements)]
        counterfactuals.append("".join(tokens))
    return counterfactuals


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts, each with a ``label`` and an ``example`` ID."""
    texts = select_texts(docs).dropna(subset="text")
    matched_labels = labels.join(docs.select("doc_id").distinct(), "doc_id")
    labels, n_rows = checkpoint_with_count(matched_labels, checkpoint)
    sampled_labels = broadcast(
        bounded_sample(labels, col("doc_id"), max_examples, n_rows)
    )
    distinct_texts = (
        texts.join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    examples, n_rows = checkpoint_with_count(
        distinct_texts.withColumn("example", xxhash64("text")), checkpoint
    )
    # One doc_id can map to multiple texts, so the join may exceed the limit.
    return (
        examples
        if n_rows <= max_examples
        else bounded_sample(examples, col("text"), max_examples, n_rows)
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word and word prefix hashes, their offsets by text, and each text's word count."""
    data, text_offsets = texts_to_byte_array(pc.utf8_lower(texts))
    word_mask = (data >= 128) | (data - np.uint8(97) < 26) | (data - np.uint8(48) < 10)
    # Curly quotes, dashes and similar punctuation have these UTF-8 lead bytes and delimit words.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        word_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    words = Words.find(word_mask, text_offsets)
    prefix_masks = np.array(
        [(1 << 8 * length) - 1 for length in (0, *_PREFIX_BYTES)], np.uint64
    )
    hashes = sliding_uint64(data)[words.starts][:, None] & prefix_masks
    hashes[:, 0] = hash_spans(data, words.starts, words.lengths)
    valid_indices = np.flatnonzero(words.lengths[:, None] >= (0, *_PREFIX_BYTES))
    term_offsets = valid_indices.searchsorted(words.bounds * len(prefix_masks))
    return (
        mix_hash64(hashes.ravel()[valid_indices]).view(np.int64),
        term_offsets,
        np.diff(words.bounds),
    )


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select terms overrepresented in toxic texts relative to those texts' share of total bytes."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            hashes, offsets = segment_unique(*_hash_terms(batch["text"])[:2])
            is_toxic = (np.asarray(batch["label"]) == 1).repeat(np.diff(offsets))
            for label in (0, 1):
                terms, counts = np.unique(hashes[is_toxic == label], return_counts=True)
                yield pa.record_batch(
                    {"term": terms, "toxic": counts * label, "texts": counts}
                )

    (toxic_share,) = examples.selectExpr(
        "try_divide(sum(label * octet_length(text)), sum(octet_length(text)))"
    ).first()
    if toxic_share in (None, 0, 1):
        return np.empty(0, np.int64)
    term_counts = examples.mapInArrow(
        count_terms, "term bigint, toxic bigint, texts bigint"
    ).groupBy("term")
    term_counts = term_counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )

    def log_likelihood_ratio(observed: Column, expected_share: float) -> Column:
        return when(
            observed > 0, observed * ln(observed / col("texts") / expected_share)
        ).otherwise(0)

    n_toxic, n_texts = col("toxic"), col("texts")
    llr = log_likelihood_ratio(n_toxic, toxic_share) + log_likelihood_ratio(
        n_texts - n_toxic, 1 - toxic_share
    )
    significant_terms = term_counts.filter(
        (n_toxic >= 2) & (n_toxic > toxic_share * n_texts) & (llr >= _MIN_EVIDENCE)
    )
    top_terms = (
        significant_terms.orderBy(llr.desc(), "term")
        .limit(max_terms)
        .select("term")
        .collect()
    )
    return np.sort(np.array([row.term for row in top_terms], np.int64))


def _build_term_features(texts: pa.Array, terms: np.ndarray) -> _SparseFeatures:
    """Return term counts normalized by the square root of the text's word count.

    Normalization reduces the effect of chance matches in long texts.
    """
    hashes, offsets, n_words = _hash_terms(texts)
    term_filter = np.zeros(_FILTER_MASK + 1, bool)
    term_filter[terms & _FILTER_MASK] = True
    candidate_indices = np.flatnonzero(term_filter[hashes & _FILTER_MASK])
    columns = terms.searchsorted(hashes[candidate_indices]).clip(max=len(terms) - 1)
    is_match = terms[columns] == hashes[candidate_indices]
    rows = offsets.searchsorted(candidate_indices[is_match], "right") - 1
    cell_keys, counts = np.unique(rows << 32 | columns[is_match], return_counts=True)
    values = 10 * counts / np.sqrt(n_words[cell_keys >> 32] + 50)
    return _SparseFeatures(cell_keys >> 32, cell_keys & 0xFFFFFFFF, values, len(texts))


def _featurize_examples(
    examples: pa.RecordBatch, terms: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> pa.RecordBatch:
    """Build features for each example (variant 0) and its counterfactuals."""
    term_pattern = "|".join(
        re.escape(term) for category in identity_terms for term in category
    )
    pattern = rf"(^|\PL)({term_pattern})($|\PL)"
    may_have_mention = pc.match_substring_regex(
        examples["text"], pattern, ignore_case=True
    ).to_pylist()
    variants = [
        (row, variant_id, variant_text)
        for row, text in enumerate(examples["text"].to_pylist())
        for variant_id, variant_text in enumerate(
            [
                text,
                *(
                    generate_counterfactuals(text, identity_terms)
                    if may_have_mention[row]
                    else ()
                ),
            ]
        )
    ]
    rows, variant_ids, texts = map(list, zip(*variants))
    features = _build_term_features(pa.array(texts), terms)
    offsets = features.rows.searchsorted(np.arange(len(texts) + 1))
    return pa.record_batch(
        {
            "example": examples["example"].take(rows),
            "variant": variant_ids,
            "label": examples["label"].take(rows),
            "columns": to_list_array(features.columns, offsets),
            "values": to_list_array(features.values, offsets),
        }
    )


def _fit_weights(
    feature_table: pa.Table, n_terms: int, pairing_penalty: float
) -> np.ndarray:
    """Fit the model and return its weights, with the bias as the last element.

    Each example in ``feature_table`` must be immediately followed by its counterfactuals.
    """
    columns, offsets = flatten_list_array(feature_table["columns"])
    rows = np.arange(len(feature_table)).repeat(np.diff(offsets))
    features = _SparseFeatures(
        rows,
        columns,
        flatten_list_array(feature_table["values"])[0],
        len(feature_table),
    )
    labels = np.asarray(feature_table["label"])
    is_original = np.asarray(feature_table["variant"]) == 0
    original_rows = np.flatnonzero(is_original)[is_original.cumsum() - 1]

    # The further a term's toxic rate is above the base rate, the weaker its L2 regularization.
    n_toxic = np.bincount(columns, (is_original * labels)[rows], n_terms)
    n_nontoxic = np.bincount(columns, is_original[rows], n_terms) - n_toxic
    base_rate = (labels[is_original].sum() + 0.5) / (is_original.sum() + 1)
    log_odds_ratio = np.log(
        (n_toxic + base_rate)
        / (n_nontoxic + 1 - base_rate)
        * (1 - base_rate)
        / base_rate
    )
    prior_variance = np.maximum(log_odds_ratio, 0.1) ** 2

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, bias = parameters[:-1], parameters[-1]
        logits = features.times(weights) + bias
        pairing_grads = (
            pairing_penalty / _NUM_COUNTERFACTUALS * (logits - logits[original_rows])
        )
        logit_grads = is_original * (sigmoid(logits) - labels)
        logit_grads += pairing_grads - np.bincount(
            original_rows, pairing_grads, len(pairing_grads)
        )
        weight_grads = np.bincount(
            columns, logit_grads[rows] * features.values, n_terms
        )
        # Add one empty, non-toxic pseudo-example so the bias is defined without training data.
        return np.append(
            weight_grads + weights / prior_variance, logit_grads.sum() + sigmoid(bias)
        )

    return minimize_with_adam(
        compute_gradient, np.zeros(n_terms + 1), steps=200, rate=0.3
    )
