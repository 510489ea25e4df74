"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    length,
    lit,
    sequence,
    substr,
    xxhash64,
)

# A pattern is materialized only for the chunk of this length that contains its ``*``. The prefix and
# suffix around a chunk are hashed once for all its patterns, which limits the cost of long strings.
_CHUNK_LENGTH = 128
# Each pattern is identified by two 64-bit hashes.
_HASH_SALTS = (1, 2)


def find_single_edit_edges(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Return edges ``(a, b)`` connecting all strings one insertion, deletion or substitution apart.

    Values in ``text_col`` must be distinct and must not contain ``*``. Each string is expanded into
    every pattern with a ``*`` wildcard replacing one character or inserted at one position. Two
    strings are one edit apart if and only if they share a pattern, so the alphabet bounds the size
    of a pattern's group, and it is enough to link each member to the group's minimum id.
    """
    chunk_start = col("start")
    replaced_length = col("replaced")
    wildcard_pos = col("at")
    prefix = left(text_col, chunk_start)
    suffix = substr(text_col, chunk_start + _CHUNK_LENGTH + replaced_length)
    chunks = (
        df.withColumn(
            "start", explode(sequence(lit(0), length(text_col), lit(_CHUNK_LENGTH)))
        )
        .withColumn("replaced", explode(lit([0, 1])))
        .filter(chunk_start + replaced_length <= length(text_col))
        .select(
            id_col,
            replaced_length,
            substr(
                text_col, chunk_start + 1, replaced_length + (_CHUNK_LENGTH - 1)
            ).alias("inside"),
            *(
                xxhash64(lit(salt), prefix, suffix).alias(f"around_{salt}")
                for salt in _HASH_SALTS
            ),
        )
    )
    max_wildcard_pos = length("inside") - replaced_length
    exploded = chunks.withColumn("at", explode(sequence(lit(0), max_wildcard_pos)))
    pattern = concat(
        left("inside", wildcard_pos),
        lit("*"),
        substr("inside", wildcard_pos + replaced_length + 1),
    )
    hash_cols = {
        f"hash_{salt}": xxhash64(f"around_{salt}", pattern) for salt in _HASH_SALTS
    }
    min_id = F.min(id_col).over(Window.partitionBy(*hash_cols))
    edges = exploded.withColumns(hash_cols).select(
        min_id.alias("a"), col(id_col).alias("b")
    )
    return edges.filter("a != b")
