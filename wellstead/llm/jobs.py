"""Jobs that run the operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``benchmark`` (item_id, text). Classifiers score every document and mark a fixed
fold as ``held_out``. Its labels are excluded from training so they can be used for evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, when

from wellstead.llm.decontamination import find_leaks
from wellstead.llm.jaccard_join import find_similarity_groups
from wellstead.llm.language_codes import train_language_model
from wellstead.llm.mixing import MixtureLevel, sample_mixture
from wellstead.llm.pu_quality import train_quality_model
from wellstead.llm.quality_rules import evaluate_quality
from wellstead.llm.repeated_passages import MIN_PASSAGE_WORDS, cut_repeated_passages
from wellstead.llm.token_attribution import attribute_tokens
from wellstead.llm.toxicity import train_toxicity_model

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20

# Training mixture config. Unlisted sources default to the web domain; sources are weighted equally.
SOURCES_BY_DOMAIN = {
    "books": ("src1", "src2"),
    "papers": ("src3", "src4", "src5"),
    "forums": ("src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.15, "papers": 0.15, "forums": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.15, "es": 0.2, "fr": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``, with all its columns."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents for expensive processing, repartitioning a single small file across all cores."""
    docs = read_table(spark, data_dir, "documents")
    file_size = docs.metadataColumn("_metadata")["file_size"]
    single_file_row = len(docs.inputFiles()) == 1 and docs.select(file_size).first()
    if single_file_row and single_file_row[0] <= _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def build_mixture_levels() -> list[MixtureLevel]:
    """Build the domain, language and source hierarchy for the training mixture."""
    domain = lit("web")
    for name, sources in SOURCES_BY_DOMAIN.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    return [
        MixtureLevel("domain", domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", "lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source", "source"),
    ]


def sentence_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count tokens per sentence. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    vocabulary = vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return attribute_tokens(spread_documents(spark, data_dir), vocabulary).drop("name")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality from positive labels only, and report the estimated class prior."""
    held_out = _is_in_fold(2, of=4)
    positives = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~held_out
    )
    model, scores = train_quality_model(
        read_table(spark, data_dir, "documents"), positives
    )
    return _select_predictions(scores, held_out, 0.7).withColumn(
        "class_prior", lit(model.prior)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(model.score(docs), held_out, 0.5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted quality rules."""
    verdicts = evaluate_quality(spread_documents(spark, data_dir)).verdicts
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    predictions = train_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and number of matches."""
    return find_similarity_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs in which the document quotes the item."""
    return find_leaks(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is duplicated elsewhere, with a hash of the remaining text.

    A repeat of over 50 words can still be too short in bytes to be removed. ``n_word_repeat_bytes``
    covers all repeats of that many words, and ``has_repeated_passage`` flags either kind of repeat.
    """
    docs = read_table(spark, data_dir, "documents")
    return cut_repeated_passages(docs, report_words=MIN_PASSAGE_WORDS).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(word_spans, 0L, (n, span) -> n + span.stop - span.start) AS n_word_repeat_bytes",
        "size(spans) + size(word_spans) > 0 AS has_repeated_passage",
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture with the configured weights and as many tokens as the corpus."""
    samples = sample_mixture(
        read_table(spark, data_dir, "documents"), build_mixture_levels()
    ).draws
    return samples.select(
        "row.doc_id", "path.*", "epoch", "place", "n_tokens", "n_taken"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _select_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
