"""Test URL rules on hand-computed cases and the tree model on held-out URLs. All hosts are fictional."""

from random import Random

import pyarrow as pa

from tests.llm.corpora import table, add_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from wellstead.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)

RULES = [
    UrlRule(BLOCK, "test"),
    UrlRule(ALLOW, "site.test", "/en/"),
    UrlRule(ALLOW, "b.example", "/"),
    UrlRule(BLOCK, "example", "/ab"),
]


def create_pages_df(spark, rows):
    return add_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string(), blocked=pa.bool_())
    )


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark):
    long_path = "/" + "x😀" * 100_000
    cases = [
        (
            "HTTP://WWW.Site.TEST/en/A?b#c",
            "www.site.test",
            "/en/A",
            "site.test/en/",
            ALLOW,
        ),
        ("http://site.test/EN/", "site.test", "/EN/", "test/", BLOCK),
        ("http://website.test/en/", "website.test", "/en/", "test/", BLOCK),
        ("http://site.test?/en/", "site.test", "", None, ALLOW),
        ("http://contest/", "contest", "/", None, ALLOW),
        ("a://b.example/ab", "b.example", "/ab", "example/ab", BLOCK),
        ("a://É.org/x://y.test/\nz", "É.org", "/x://y.test/\nz", None, ALLOW),
        (f"a://b{long_path}", "b", long_path, None, ALLOW),
        *(
            (url, "", "", None, ALLOW)
            for url in (None, None, "", "site.test/en/", "://")
        ),
    ]
    untrained_model = train_url_model(create_pages_df(spark, []))
    classified_df = classify_urls(
        create_pages_df(spark, [(None, case[0]) for case in cases]),
        untrained_model,
        RULES,
    )
    assert_same_rows(
        collect_rows(classified_df.drop("block_score")),
        [(None, *case[1:]) for case in cases],
    )
    assert classify_urls(create_pages_df(spark, []), untrained_model).collect() == []


def test_tree_model_learns_feature_interactions(spark, plan_log):
    rng = Random(1)

    def generate_example(page_id: int) -> tuple:
        n_digits = rng.choice([0, 5])
        depth = rng.randint(1, 6)
        tld = rng.choices(["example", "test", "invalid"], [4, 4, 1])[0]
        host = "".join(
            rng.choices("abcdef", k=9 - n_digits) + rng.choices("0123", k=n_digits)
        )
        blocked = tld == "invalid" or (n_digits > 0 and depth > 3)
        return page_id, f"https://{host}.{tld}{'/page' * depth}?a=1", blocked

    rows = [generate_example(page_id) for page_id in range(1500)]
    model = train_url_model(
        create_pages_df(spark, [*rows[:1000], (1, None, True), (2, "x")]), n_trees=4
    )
    predictions = classify_urls(create_pages_df(spark, rows[1000:]), model).collect()
    assert (
        sum((row.verdict == BLOCK) == rows[row.page_id][2] for row in predictions)
        >= 495
    )
    assert not [
        step for step in plan_log.steps() if "Python" in step or "InArrow" in step
    ]
    assert plan_log.unscalable_steps() == []
