"""Small edge-case tables for tests. All names, numbers and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta

from wellstead import schema

BIG_ID = 2**53 + 1

# Two states share a name, and one has a whitespace-padded name that nothing matches.
STATES = [
    (1, "NY", "Northland"),
    (2, "WV", "Westland"),
    (5, "TW", "Twin"),
    (BIG_ID, "T2", "Twin"),
    (7, "IL", "Île \U0001d49c"),
    (8, "FF", "Île ﬁ"),
    (9, "PD", " Padded"),
    (10, "NO", "Nowhere"),
]
STATE_IDS = [1, 1, 2, 5, BIG_ID, 7, 8, 404]
AREAS = [
    "Northland",
    "Westland",
    "Twin",
    "Île \U0001d49c",
    "Île ﬁ",
    "Padded",
    "northland",
    "",
]
STATUSES = {
    1: "Active",
    2: "Plugged",
    4: "Active",
    5: None,
    6: None,
    7: "",
    8: "ACTIVE",
}
SPUD_DATES = [
    None,
    date(1860, 1, 1),
    date(2021, 2, 28),
    date(2021, 3, 1),
    date(2030, 1, 1),
]

RATES = ["0", "7", " 12 ", "1.5", "-2", "3e2", "", "NA"]
MISSING_VALUES = [None, "", "NA", " NA ", "nan", "#N/A N/A", " ", "\t\xa0"]
COUNTIES = [
    "Erie",
    " ERIE ",
    "o'brien",
    "elk-run",
    "st. léger",
    "a1b  c",
    "Nan",
    'x,"y"\r\nz\\',
]
OPERATORS = [
    "Acme, Inc.",
    "Acme, Inc.\x85",
    "ACME LLC",
    "Birch",
    "Cedar\nOil",
    "Dune\\Co",
    "Élan",
]
LATITUDES = [
    "42.5",
    " 42.50 ",
    "-90",
    "90.0001",
    "0",
    "-0",
    ".5",
    "4.2E+01",
    "-Inf",
    "12d",
    "4,5",
]
LONGITUDES = ["-78.5", "180", "-180", "181", "0", "+7.", "0x1p3", "infinity", "1e", "٣"]
DATES = [
    "3/4/1880",
    "13/4/2001 12:00:00 AM",
    "2/30/2001",
    "2011-12-30",
    "2020-01-31T23:30:00-05:00",
    "2020-1",
    "fEB 2024",
    "September 1500",
    "Sept 2024",
    "20010304",
    "2001/3/4",
    "3/4/01",
    "0000-01-01",
    "2020-01-31 noon",
]


def generate_edge_case_tables(seed: int) -> dict[schema.Table, list[tuple]]:
    """Generate rows for all ten tables by sampling from the values above."""
    rng = random.Random(seed)
    return {
        schema.STATE: STATES,
        schema.COUNTY: [
            (1, 1, "Erie"),
            (2, 2, "Erie"),
            (3, 1, ""),
            (4, 404, "Lost"),
            (5, 1, "erie"),
            (6, 1, "O'Brien"),
            (BIG_ID, BIG_ID, "O'Brien"),
        ],
        schema.OPERATOR: [
            (1, "Acme, Inc."),
            (2, ""),
            (3, " Birch"),
            (4, "Idle"),
            (BIG_ID, "Élan"),
        ],
        schema.STATUS: list(STATUSES.items()),
        schema.WELL: [
            _random_well_row(rng, well_number) for well_number in range(1, 200)
        ],
        schema.FACT: _random_fact_rows(rng),
        schema.REGISTRY: [
            _random_registry_row(rng, n) for n in rng.sample(range(-50, 5000), 500)
        ],
        schema.DELIVERIES: [
            (
                delivery_id,
                _random_timestamp(rng),
                _random_rate_csv(rng, "Crude Oil"),
                _random_rate_csv(rng, "Natural Gas"),
            )
            for delivery_id in rng.sample(range(1000), 120)
        ],
        schema.REVISIONS: rng.choices(
            [_random_revision_row(rng, n) for n in range(300)], k=500
        ),
        schema.REMOVALS: [
            (1, 1, 2, None, 4),
            (2, 10, 2, 404, None),
            (3, 404, 404, BIG_ID, 5),
            (4, 10, None, None, None),
            (5, 405, None, None, None),
        ],
    }


def _choose_with_outliers(
    rng: random.Random,
    values: list,
    outliers: list = MISSING_VALUES,
    outlier_rate: float = 0.15,
):
    return rng.choice(outliers if rng.random() < outlier_rate else values)


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2025, 6, 24) + timedelta(hours=12 * rng.randrange(28))


def _month_from_index(month_index: int) -> date:
    return date(2020 + month_index // 12, month_index % 12 + 1, 1)


def _random_volume(rng: random.Random) -> float | None:
    return _choose_with_outliers(
        rng, [3100.0, 3000.0, 2900.5], [None, 0.0, -50.0, 31000.0], 0.3
    )


def _random_well_row(rng: random.Random, well_number: int) -> tuple:
    return (
        well_number * 3,
        f"{well_number:014d}",
        rng.choice(["Alpha 1", "", None]),
        rng.choice(STATE_IDS),
        rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, BIG_ID, 404, None]),
        rng.choice([1, 2, 3, BIG_ID, 404, None]),
        rng.choice([1, 2, 4, 5, 7, 8, 404, None]),
        _choose_with_outliers(rng, [42.5, 42.6, 42.75], [None, 0.0, -42.5, 90.0]),
        _choose_with_outliers(rng, [-78.5, -78.4], [None, 0.0, 180.0, -180.0]),
        rng.choice(SPUD_DATES),
        rng.choice([None, date(2001, 3, 4), date(2020, 1, 31), date(2030, 1, 1)]),
    )


def _random_fact_rows(rng: random.Random) -> list[tuple]:
    keys = [
        (state_id, _month_from_index(month_index))
        for state_id in sorted(set(STATE_IDS))
        for month_index in range(rng.randrange(40, 50))
        if rng.random() < 0.85 and (state_id, month_index // 12) != (2, 1)
    ]
    return [
        (
            BIG_ID + 2 * i,
            *key,
            _random_volume(rng),
            _random_volume(rng),
            None,
            _random_timestamp(rng),
        )
        for i, key in enumerate(keys)
    ]


def _random_registry_row(rng: random.Random, record_id: int) -> tuple:
    api_numbers = [
        "0" * 14,
        f"{rng.randrange(170, 230):014d}",
        f" {rng.randrange(170, 230):014d}",
    ]
    return (
        record_id,
        _random_timestamp(rng),
        _choose_with_outliers(rng, ["NY", "WV", "T2"], ["ny", "ZZ", ""]),
        _choose_with_outliers(rng, api_numbers),
        _choose_with_outliers(rng, ["Alpha 1", 'The "Big" One\\', "x" * 3000]),
        _choose_with_outliers(rng, COUNTIES),
        _choose_with_outliers(rng, OPERATORS),
        _choose_with_outliers(
            rng, ["Active", "Active", " Plugged", "active", "Drilling"]
        ),
        _choose_with_outliers(rng, LATITUDES),
        _choose_with_outliers(rng, LONGITUDES),
        _choose_with_outliers(rng, DATES),
        _choose_with_outliers(rng, DATES),
    )


def _random_rate_csv(rng: random.Random, metric: str) -> str | None:
    if rng.random() < 0.06:
        return rng.choice([None, "", "\r\n\n", "month,Northland\nFeb 2024,1", "Month"])
    areas = rng.sample(
        [*AREAS, "U.S.", "U.S.", "Twin", "Other States"], rng.randrange(5)
    )
    areas.insert(rng.randint(0, len(areas)), "Month")
    headers = [
        " Month\xa0" if a == "Month" else f" {a}\t{metric} (per Day)" for a in areas
    ]
    lines = [",".join(headers + _choose_with_outliers(rng, [[]], [["Month"]], 0.04))]
    for month_index in rng.sample(range(42, 52), rng.randrange(5)):
        month_strings = [
            f"{_month_from_index(month_index):{fmt}}"
            for fmt in ("%b %Y", " %Y-%m-15 ", "%B %Y")
        ]
        cells = [
            (
                _choose_with_outliers(
                    rng, month_strings, ["Total", "", "Feb 2024"], 0.04
                )
                if area == "Month"
                else _choose_with_outliers(rng, RATES, ["W", " "], 0.02)
            )
            for area in areas
        ]
        full_line = ",".join(cells)
        truncated_line = ",".join(cells[:-1])
        lines += _choose_with_outliers(
            rng, [[full_line]], [[truncated_line, ""], [full_line + ",9"]]
        )
    return rng.choice(["\n", "\r\n"]).join(
        _choose_with_outliers(rng, [lines], [["", *lines, ""]])
    )


def _random_revision_row(rng: random.Random, revision_id: int) -> tuple:
    area = rng.choice([*AREAS, None])
    random_key = (
        area,
        _choose_with_outliers(rng, [_month_from_index(rng.randrange(40, 56))], [None]),
    )
    key = rng.choice([("Westland", _month_from_index(41)), random_key, random_key])
    return (
        revision_id,
        *key,
        _random_volume(rng),
        _random_volume(rng),
        rng.choice(["S", None]),
        _random_timestamp(rng),
    )
