"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve the input schema. Every stage accepts empty input, nulls in any column,
duplicate rows and extra columns of any name; its docstring describes how they are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wellstead.llm.decontamination import drop_leaks
from wellstead.llm.jaccard_join import drop_near_duplicates
from wellstead.llm.jobs import read_table, build_mixture_levels, spread_documents
from wellstead.llm.mixing import sample_mixture
from wellstead.llm.quality_rules import drop_low_quality
from wellstead.llm.repeated_passages import MIN_PASSAGE_WORDS, remove_repeated_passages
from wellstead.runtime import checkpoint_as_table, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, with the lowest ID. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated passage of more than 50 words or at least 400 bytes.

    Recomputes ``n_chars`` and drops documents that have no text left. Texts with no such passage,
    including null texts, are unchanged.
    """
    cleaned_df = remove_repeated_passages(docs, words=MIN_PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows contaminated by a benchmark item. Null and empty texts never match."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the domain, language and source weights, one row per draw.

    Texts with no words are never sampled, and a null language or source forms its own group.
    The sampling columns overwrite any input columns with the same names.
    """
    sampled_df = sample_mixture(docs, build_mixture_levels()).draws
    sampling_cols = ("path.domain", "epoch", "place", "n_tokens", "n_taken")
    input_struct = col("row").dropFields(
        *(name.removeprefix("path.") for name in sampling_cols)
    )
    return sampled_df.withColumn("row", input_struct).select("row.*", *sampling_cols)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeats),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = spread_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint_as_table(final_stage(spark, docs, sf_dir))
