"""Allow or block pages by URL, using built-in Spark functions.

Explicit rules take precedence. All other URLs are classified by boosted trees on lexical features.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sqrt,
    translate,
    try_divide,
    when,
)

from wellstead.llm.boosted_trees import (
    N_BINS,
    TreeEnsemble,
    binned,
    train_boosted_trees,
)
from wellstead.llm.corpus import MaterializedTable

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Pseudo-count of allowed URLs used to smooth each suffix's block rate.
_SUFFIX_SMOOTHING = 20


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """The tree ensemble and each suffix's frequency and block rate in the training data."""

    forest: TreeEnsemble
    suffixes: MaterializedTable


def train_url_model(
    labelled_urls: DataFrame,
    n_trees: int = 8,
    depth: int = 3,
    learning_rate: float = 0.5,
) -> UrlModel:
    """Train on the ``url`` and boolean ``blocked`` columns, dropping rows where either is null.

    Rows are not deduplicated. With no training rows, the model allows every URL.
    """
    urls = _parse_urls(
        labelled_urls.select("url", col("blocked").alias("label")).dropna()
    )
    by_suffix = urls.withColumn(
        "suffix", explode(array(*_url_suffix_columns()))
    ).groupBy("suffix")
    statistics = array(
        binned(N_BINS * sqrt(count_if("label") / (count("*") + _SUFFIX_SMOOTHING))),
        binned(log2(count("*") + 1)),
    )
    suffix_stats = MaterializedTable.store(
        by_suffix.agg(statistics.alias("statistics"))
    )
    return UrlModel(
        train_boosted_trees(
            _with_url_features(urls, suffix_stats), n_trees, depth, learning_rate
        ),
        suffix_stats,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path continues up to ``?`` or ``#``. Null URLs and URLs without ``://`` have an
    empty host and path but are still scored. The longest matching rule applies, with ties resolved
    in favour of blocking. Unmatched URLs are blocked if their score is at least ``threshold``.
    Duplicate rows are preserved.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"The verdict of a rule must be {ALLOW} or {BLOCK}.")
    host, path = col("host"), col("path")
    matched_rule = when(lit(False), lit(["", ""]))
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule)
    ):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        outcome = lit([rule.name, rule.verdict])
        matched_rule = matched_rule.when(
            host_matches & path.startswith(rule.path), outcome
        )
    scored = _with_url_features(
        _parse_urls(pages.select("page_id", "url")), model.suffixes
    )
    scored = scored.withColumns(
        {"fitting": matched_rule, "block_score": model.forest.chance}
    )
    model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        col("fitting")[0].alias("rule"),
        coalesce(col("fitting")[1], model_verdict).alias("verdict"),
        "block_score",
    )


def _parse_urls(df: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, _UPPER_CASE, _UPPER_CASE.lower())
    return df.withColumns({"url": url, "host": host, "path": path, "query": query})


def _url_suffix_columns() -> tuple[Column, Column]:
    """Return the host's top-level domain (``.org``) and the path's file extension (``/html``)."""
    return (
        concat(lit("."), regexp_extract("host", r"\.([^.:]{1,24})(:\d*)?$", 1)),
        concat(lit("/"), regexp_extract("path", r"\.(\w{1,8})$", 1)),
    )


def _with_url_features(urls: DataFrame, suffix_stats: MaterializedTable) -> DataFrame:
    def count_matches(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def scaled_match_ratio(column: str, pattern: str) -> Column:
        return N_BINS * try_divide(count_matches(column, pattern), length(column))

    lexical_features = (
        *(6 * log2(length(part) + 1) for part in ("url", "host", "path", "query")),
        count_matches("path", "[^/]+"),
        count_matches("host", "[^.]+"),
        count_matches("query", "[^?&]+"),
        count_matches("host", "[^a-z0-9.]"),
        scaled_match_ratio("url", "[0-9]"),
        scaled_match_ratio("host", "[0-9]"),
        8 * _shannon_entropy(col("url")),
        8 * _shannon_entropy(col("host")),
    )
    urls = urls.withColumn("features", array(*map(binned, lexical_features)))
    for suffix in _url_suffix_columns():
        urls = suffix_stats.onto(urls.withColumn("suffix", suffix), "left", "suffix")
        features = concat("features", coalesce("statistics", lit([0, 0])))
        urls = urls.withColumn("features", features).drop("statistics")
    return urls


def _shannon_entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's characters, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    return aggregate(characters, lit(0.0), add_entropy_term)
