"""Quality filtering by weak supervision, using built-in Spark functions.

Each rule votes good or bad, or abstains. No rule has a veto: a label model learns each rule's
accuracy from the whole corpus, and documents are classified by their posterior probability of
being good.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wellstead.llm.corpus import WORD_PATTERN, row_key, select_texts, exclude_by_row_key
from wellstead.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from wellstead.runtime import checkpoint_as_table

_WINDOW_WORDS = 5

# Documents that are too short to evaluate or too repetitive are dropped regardless of the votes.
_BASE_FAILED_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


class QualityRule(NamedTuple):
    """Two SQL predicates on the output of ``compute_text_signals``. Abstains if neither holds."""

    name: str
    good_if: str
    bad_if: str

    @property
    def vote(self) -> Column:
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule(
        "symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words + 2"
    ),
    QualityRule(
        "letters",
        "n_nonletters <= 0.08 * word_chars",
        "n_nonletters > 0.25 * word_chars + 60",
    ),
    QualityRule(
        "capitals",
        "n_capitals <= 0.1 * word_chars",
        "n_capitals > 0.4 * word_chars + 20",
    ),
    QualityRule(
        "stray_marks",
        "n_stray_marks <= 0.02 * n_words",
        "n_stray_marks > 0.15 * n_words + 2",
    ),
    QualityRule(
        "stutter", "n_stutters <= 0.05 * n_words", "n_stutters > 0.2 * n_words + 1"
    ),
    QualityRule(
        "phrases", "n_repeat_words <= 0.1 * n_words", "n_repeat_words > 0.5 * n_words"
    ),
    QualityRule(
        "lines", "n_lines > 2 AND n_dup_lines = 0", "n_dup_lines > 0.5 * n_lines"
    ),
    QualityRule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 10 * n_words",
        "n_words >= 20 AND word_chars NOT BETWEEN 2 * n_words AND 16 * n_words",
    ),
)


class QualityResult(NamedTuple):
    """Per-document quality verdicts and the label model that produced them."""

    verdicts: DataFrame
    model: LabelModel


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> QualityResult:
    """Compute each row's text signals, ``votes``, ``quality``, ``base_failed`` and ``kept``.

    A document is kept if its posterior ``quality`` reaches ``threshold`` and it has at least ten
    words, at most a fifth of them in repeated phrases. All rules abstain on a text without words,
    which is never kept. Duplicate rows each contribute votes and get the same verdict; null ids are
    preserved. Empty input returns no rows and a model that retains its priors.
    """
    votes = array(
        *(when(col("n_words") > 0, rule.vote).otherwise(ABSTAIN) for rule in rules)
    )
    with_votes = checkpoint_as_table(compute_text_signals(docs)).withColumn(
        "votes", votes
    )
    model = LabelModel.fit(with_votes, len(rules))
    verdicts = with_votes.withColumns(
        {
            "quality": model.posterior(col("votes")),
            "base_failed": expr(_BASE_FAILED_CONDITION),
        }
    )
    passes_filter = ~col("base_failed") & (col("quality") >= threshold)
    return QualityResult(verdicts.withColumn("kept", passes_filter), model)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    return exclude_by_row_key(
        docs, evaluate_quality(docs, rules, threshold).verdicts.filter("NOT kept")
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and these counts over each whole text (all 0 for null text).

    - ``n_words`` and ``word_chars``: words and the code points in them;
    - ``n_symbols``: characters in ``#*$%&|<>``;
    - ``n_nonletters`` and ``n_capitals``: non-letter and uppercase characters in words;
    - ``n_stray_marks``: words that end in a symbol or in two exclamation or question marks;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines and those that duplicate an earlier one;
    - ``n_stutters``: words equal to the previous word;
    - ``n_repeat_words``: words covered by any 5-gram that occurs more than once in the text.
    """
    text = coalesce("text", lit(""))

    def find_all(pattern: str) -> Column:
        return regexp_extract_all(text, lit(pattern), 0)

    def count_chars(strings: Column | str) -> Column:
        return length(concat_ws("", strings))

    tokenised = select_texts(docs).select(
        "*",
        row_key(),
        find_all(WORD_PATTERN).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    tokenised = tokenised.withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": count_chars("words"),
        "n_symbols": count_chars(find_all("[#*$%&|<>]+")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
        "n_lines": size("lines"),
        "n_nonletters": count_chars(find_all(r"[^\s\p{L}\p{M}]+")),
        "n_capitals": count_chars(find_all(r"\p{Lu}+")),
        "n_stray_marks": size(find_all(r"[#*$%&|<>!?](?!\S)(?<![^!?][!?])")),
        "n_stutters": size(
            F.filter("hashes", lambda word, i: word == get("hashes", i - 1))
        ),
    }
    signal_columns = (
        count.cast("bigint").alias(name) for name, count in counts.items()
    )
    return _add_repeat_word_counts(tokenised).select(
        "doc_id", "row_key", *signal_columns
    )


def _add_repeat_word_counts(tokenised: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, sorting each text's windows by 64-bit hash to find duplicates.

    Each array is a column that the next step references more than once. Spark would otherwise
    inline it and recompute it for every element.
    """
    n_windows = greatest(size("hashes") - (_WINDOW_WORDS - 1), lit(0))
    has_repeats = size(array_distinct("windows")) < size("windows")

    def hash_window(word_hash: Column, pos: Column) -> Column:
        return xxhash64(
            word_hash, *(get("hashes", pos + i) for i in range(1, _WINDOW_WORDS))
        )

    def with_position(window: Column, pos: Column) -> Column:
        return struct(window.alias("hash"), pos.alias("at"))

    def is_duplicate(window: Column, i: Column) -> Column:
        return window.hash.isin(get("ordered", i - 1).hash, get("ordered", i + 1).hash)

    def count_newly_covered(start: Column, i: Column) -> Column:
        return least(start - get("starts", i - 1), lit(_WINDOW_WORDS))

    n_covered = aggregate(
        transform("starts", count_newly_covered), lit(0), lambda acc, x: acc + x
    )
    return (
        tokenised.withColumn(
            "windows", transform(F.slice("hashes", 1, n_windows), hash_window)
        )
        .withColumn(
            "ordered",
            when(has_repeats, sort_array(transform("windows", with_position))),
        )
        .withColumn("starts", sort_array(F.filter("ordered", is_duplicate).at))
        .withColumn("n_repeat_words", coalesce(n_covered, lit(0)))
    )
