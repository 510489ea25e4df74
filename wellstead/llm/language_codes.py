"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and a logistic classifier over hashed byte n-grams predicts each bit.
The large Hamming distance between codewords tolerates some bit errors. Loss-weighted decoding
(Escalera, Pujol and Radeva, 2010) picks the nearest codeword, weighting each bit by its training
accuracy on that language.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    substring,
    when,
    xxhash64,
)

from wellstead.llm.arrays import (
    flatten_list_array,
    to_list_array,
    texts_to_byte_array,
    split_text_batches,
)
from wellstead.llm.corpus import select_texts
from wellstead.llm.descent import minimize_with_adam, sigmoid

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\pL"
_BUCKET_BITS = 12
_NGRAM_BYTES = (2, 3)
_EXCERPT_CHARACTERS = 40


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one codeword of 1 and -1 per language. Any two differ in at least half of their bits.

    Up to six languages use an exhaustive code (one bit per binary split); more use Hadamard rows.
    """
    language_ids = np.arange(n_languages)
    row_indices = (1 << language_ids) >> 1 if n_languages <= 6 else language_ids
    column_indices = np.arange(1, 1 << int(row_indices.max(initial=1)).bit_length())
    return np.where(np.bitwise_count(row_indices[:, None] & column_indices) % 2, -1, 1)


class LanguageModel(NamedTuple):
    """ECOC classifier with one ``weights`` column per bit and per-language bit weights (``trust``)."""

    languages: tuple[str, ...]
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, docs: DataFrame, min_margin: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each row.

        A prediction is ambiguous if the top two scores differ by less than ``min_margin``. Ties go
        to the language that sorts first. The result is ``und``, ambiguous and scored 0 if the text
        is null or has no letters, or if the model has no languages. Texts are not truncated.
        """

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Two leading zero scores provide the fallback label and guarantee a second-best score.
            labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages])
            for batch in split_text_batches(batches):
                has_letter = pc.match_substring_regex(
                    batch["text"], _LETTER_PATTERN
                ).fill_null(False)
                scores = np.zeros((len(batch), len(labels)))
                scores[:, 2:] = self.decode(
                    _compute_ngram_features(batch["text"]) @ self.weights
                )
                scores *= np.asarray(has_letter)[:, None]
                second_best, best = np.sort(scores)[:, -2:].T
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": labels.take(scores.argmax(axis=1)),
                        "score": best.round(9),
                        "ambiguous": best - second_best < min_margin,
                    }
                )

        schema = "doc_id bigint, lang_pred string, score double, ambiguous boolean"
        return select_texts(docs).mapInArrow(predict_batches, schema)

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert each row of per-bit logits to per-language scores that sum to 1."""
        codewords = build_codewords(len(self.languages))
        losses = sum(
            np.logaddexp(0, -sign * logits) @ (self.trust * (codewords == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in only about half of their bits, so double the gap in mean loss.
        raw_scores = np.exp(
            2 * (losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        )
        return raw_scores / raw_scores.sum(axis=1, keepdims=True)


def train_language_model(
    examples: DataFrame, max_examples: int = 1600
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling up to ``max_examples`` rows evenly across languages.

    Rows with a null language or no letters are skipped, and texts are deduplicated. Each text is
    used both in full and as a short excerpt so that the model also handles short inputs.
    """
    sampled = _sample_per_language(
        examples.select("text", "lang").dropna(), max_examples
    )
    variants = array(
        "text", substring("text", expr("length(text) DIV 2"), _EXCERPT_CHARACTERS)
    )
    augmented = sampled.select(
        "lang", "place", posexplode(variants).alias("form", "text")
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            features = _compute_ngram_features(batch["text"])
            rows, buckets = features.nonzero()
            offsets = rows.searchsorted(np.arange(len(batch) + 1))
            sparse = {
                "buckets": buckets.astype(np.int16),
                "values": features[rows, buckets],
            }
            list_columns = {
                name: to_list_array(values, offsets) for name, values in sparse.items()
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("lang", "place", "form")} | list_columns
            )

    schema = (
        "lang string, place int, form int, buckets array<smallint>, values array<float>"
    )
    feature_table = augmented.mapInArrow(extract_features, schema).toArrow()
    return _fit_language_model(
        feature_table.sort_by(
            [(name, "ascending") for name in ("lang", "place", "form")]
        )
    )


def _sample_per_language(examples: DataFrame, max_examples: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes in each language, ranked by ``place``."""
    examples = examples.filter(col("text").rlike(_LETTER_PATTERN))
    examples = examples.withColumn(
        "draw", pmod(xxhash64("text"), lit(1 << 53)) / (1 << 53)
    )
    language_counts = examples.groupBy("lang").agg(approx_count_distinct("draw"))
    language_counts = language_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(language_counts) > min(MAX_LANGUAGES, max_examples):
        raise ValueError(
            f"There are more than {min(MAX_LANGUAGES, max_examples)} languages to learn."
        )
    quota = max_examples // max(len(language_counts), 1)
    sample_fraction = when(lit(False), 0.0)
    for language, count in language_counts:
        sample_fraction = sample_fraction.when(
            col("lang") == language, (1.2 * quota + 20) / max(count, 1)
        )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    candidates = examples.filter(col("draw") < sample_fraction).distinct()
    return candidates.withColumn("place", rank).filter(col("place") <= quota)


def _compute_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram relative frequencies."""
    data, offsets = texts_to_byte_array(pc.utf8_lower(texts))
    data = np.append(np.maximum(data, 32), np.zeros(4, np.uint8))
    byte_windows = np.ndarray(offsets[-1], "<u4", data, strides=(1,))
    counts = np.zeros((len(texts), 1 << _BUCKET_BITS), np.float32)
    for length in _NGRAM_BYTES:
        hashes = (byte_windows & np.uint32((1 << 8 * length) - 1)) * np.uint32(
            0x9E3779B1
        )
        hashes >>= np.uint32(32 - _BUCKET_BITS)
        for row, (start, stop) in enumerate(
            zip(offsets[:-1], (offsets[1:] - length + 1).clip(0))
        ):
            counts[row] += np.bincount(hashes[start:stop], minlength=counts.shape[1])
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))


def _fit_language_model(feature_table: pa.Table) -> LanguageModel:
    languages, language_ids = np.unique(
        feature_table["lang"].to_numpy(), return_inverse=True
    )
    buckets, offsets = flatten_list_array(feature_table["buckets"])
    features = np.zeros((len(feature_table), 1 << _BUCKET_BITS), np.float32)
    rows = np.arange(len(feature_table), dtype=np.int32).repeat(np.diff(offsets))
    features[rows, buckets] = flatten_list_array(feature_table["values"])[0]
    codewords = build_codewords(len(languages))
    target_bits = (codewords[language_ids] > 0).astype(np.float32)

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (
            (sigmoid(features @ weights) - target_bits).T @ features
        ).T + 0.1 * weights

    weights = minimize_with_adam(
        gradient, np.zeros((features.shape[1], codewords.shape[1]), np.float32), 60, 0.3
    )
    is_correct = (features @ weights > 0) == target_bits
    correct_counts = 1 + np.eye(len(languages))[language_ids].T @ is_correct
    bit_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages), weights.astype(np.float64), bit_weights)
