"""Small test corpora. All texts are synthetic, and many are intentionally malformed."""

import re
from collections.abc import Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_key",
        "_key",
        "block",
        "node",
        "size",
        "spans",
        "rest",
        "offset",
        "words",
    ),
    *(
        "votes",
        "kept",
        "score",
        "label",
        "features",
        "path",
        "epoch",
        "place",
        "n_tokens",
        "draw",
    ),
    *("sections", "host", "rule", "a.b"),
)

LONG_TEXT = " ".join(f"w{i * i % 100_003}" for i in range(50_000))

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\r\x0b\x0c"),
    (904, "one"),
    (None, "a text without an id"),
    (None, None),
    (905, "the very same row stands here twice, with all its eleven words"),
    (905, "the very same row stands here twice, with all its eleven words"),
    (906, "one id"),
    (906, "with two texts"),
    (-(2**63), "ÄÖÜ ß \x00 😀\u00a0İ \u2028 漢字"),
    (2**63 - 1, "12 34 !!"),
    (907, LONG_TEXT),
]


def table(
    spark: SparkSession, rows: Sequence[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, padding short rows with nulls."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(3)


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text, lang, source, n_chars) plus ``CONFLICTING_COLUMNS``."""
    string_type = pa.string()
    columns = {
        "doc_id": pa.int64(),
        "text": string_type,
        "lang": string_type,
        "source": string_type,
    }
    return add_conflicting_columns(table(spark, rows, **columns, n_chars=pa.int64()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: Random, n_words: int, syllables: str = "ka lo mi ren tu sé ba nor"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        + rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(n_words)
    )
    return " ".join(words).replace("\n ", "\n")


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [generate_text(rng, 1)] * rng.randint(
            0, 1
        )
    return " ".join(words)
