"""Test fuzzy grouping of operator names against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations
from os.path import commonprefix

import pytest

from tests.support import brute_force_components, collect_rows, run_sql, write_tables
from wellstead.plans.wells.jobs import operator_name_groups
from wellstead.schema import OPERATOR

# Fictional company names; the typos are intentional.
NAMES = [
    "Acme Oil, Inc.",
    "ACME  OIL llc",
    "Acme Oil & Co_Ltd",
    "Acme Oyl",
    "Acme Oils",
    "Inc.",
    "LLC",
    "",
    "Cocoa Company",
    "Coa",
    "Northfield",
    "Northfeld",
    "Nortfeld",
    "Nortfel",
    "Xorthfield",
    "Northfields",
    "Nrothfield",
    "Pétrole Brut",
    "Petrole Brut",
    "Pètrolè Brut",
    "\U00020000rillers 1",
    "Drillers 1",
    "Long" * 400,
    "Long" * 200 + "x" + "Long" * 200,
    *(f"Same {'.' * n_dots} Name" for n_dots in range(60)),
    *(f"Numbered {number}" for number in range(120)),
]


def normalize_company_name(name: str) -> str:
    words = re.findall(r"[^\W_]+", name.lower())
    legal_forms = {"inc", "llc", "co", "corp", "ltd", "company", "lp"}
    return "".join(word for word in words if word not in legal_forms)


def is_fuzzy_match(a: str, b: str) -> bool:
    if a == b or min(len(a), len(b)) < 8:
        return a == b != ""
    prefix_len = len(commonprefix([a, b]))
    return any(
        a[prefix_len + i :] == b[prefix_len + j :] for i, j in ((1, 1), (1, 0), (0, 1))
    )


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_groups_are_connected_components_of_fuzzy_matches(
    spark, request, sample_dir, tmp_path, source
):
    data_dir = sample_dir
    if source == "awkward":
        request.getfixturevalue("as_if_large")
        data_dir = write_tables(tmp_path, {OPERATOR: list(enumerate(reversed(NAMES)))})
    _, operators = run_sql(
        data_dir,
        "SELECT operator_id, operator_name, count(well_id) "
        "FROM dim_operator LEFT JOIN dim_well USING (operator_id) GROUP BY ALL",
    )
    names = {operator_id: name for operator_id, name, _ in operators}
    normalized_names = {
        operator_id: normalize_company_name(name) for operator_id, name in names.items()
    }
    pairs = (
        pair
        for pair in combinations(normalized_names, 2)
        if is_fuzzy_match(*map(normalized_names.get, pair))
    )
    group_by_operator = brute_force_components(normalized_names, pairs)
    group_sizes = Counter(group_by_operator.values())
    well_counts = Counter()
    for operator_id, _, count in operators:
        well_counts[group_by_operator[operator_id]] += count

    assert sorted(collect_rows(operator_name_groups(spark, data_dir))) == sorted(
        (
            operator_id,
            group_id,
            names[group_id],
            group_sizes[group_id],
            well_counts[group_id],
        )
        for operator_id, group_id in group_by_operator.items()
    )
