"""Synthetic input tables with edge cases and deliberately malformed values for the tests."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

from tests.support import THREE_PEAKS, quarter, make_quarterly_rows

NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_NAMES = [
    "",
    " padded ",
    "Upper",
    "upper",
    'comma, "quote"',
    "slash/back\\slash",
    "line\nbreak",
    "île_Øst",
    "～",
    "\U0001f30d",
    "#hash",
    "_hidden",
    "..",
    "100%=*?[{",
    "null",
    "long" * 80,
]
SIBLING_COUNTRIES = [f"district_{number}" for number in range(12)]
NESTED_COUNTRIES = [f"level_{depth}" for depth in range(11)]
CIRCULAR_PARENT_COUNTRIES = [
    "own_parent",
    "own_parents_child",
    "pair_a",
    "pair_b",
    "ring_a",
    "ring_b",
    "ring_c",
    "tail",
]
CYCLICAL_COUNTRIES = (
    EDGE_CASE_NAMES + SIBLING_COUNTRIES + NESTED_COUNTRIES + CIRCULAR_PARENT_COUNTRIES
)

EDGE_CASE_SERIES = {
    "single": [4],
    "double": [4, 5],
    "triple": [5, 3, 6],
    "shortest": [5, 3, 6, 7],
    "constant": [4.1] * 60,
    "zero": [0] * 60,
    "rising": [0.1 * i for i in range(60)],
    "falling": [9 - 0.1 * i for i in range(60)],
    "negative": [rate - 4 for rate in THREE_PEAKS * 5],
    "holes": [rate if i % 3 else None for i, rate in enumerate(THREE_PEAKS * 5)],
}
INVALID_PARAMETERS = {
    "no_multiplier": (None, None),
    "nan_multiplier": (NAN, None),
    "infinite_multiplier": (INFINITY, "bad"),
    "negative_multiplier": (-1.0, None),
    "padded_bound": (1.0, " 2005Q1"),
    "trailing_newline": (1.0, "2005Q1\n"),
    "fifth_quarter": (1.0, "2005Q5"),
    "late_bound": (1.0, "2099Q1"),
    "zero_multiplier": (0.0, ""),
    "bounded": (0.5, "2004Q3"),
}

INVALID_VALUES = [
    "",
    "n/a",
    "NaN",
    "5,4",
    "1e3",
    ".5",
    "5.",
    "５.１",
    "4.5\n",
    "\t4.5",
    "1234567890",
]
VALID_VALUES = [None, ".", " . ", " 4.50 ", "+4.5", "-0.5", "000000004.123456789", "45"]
INVALID_DATES = [
    None,
    "",
    "2019-02-30",
    "2008-07",
    "2008-7-01",
    "20080701",
    "0000-01-01",
    "2008-07-01T00",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    rates = {
        name: _make_cyclical_rates(rng, 60)
        for name in [*CYCLICAL_COUNTRIES, *INVALID_PARAMETERS, "unlisted"]
    }
    rates |= EDGE_CASE_SERIES
    rates["level_4"][30:34] = [None] * 4
    tables = {
        "urate_quarterly": [
            row
            for name, series in rates.items()
            for row in make_quarterly_rows(name, series)
        ],
        "country_parameters": _make_parameters(rng),
        "excluded_countries": [
            ("upper", "x"),
            ("upper", None),
            (None, "x"),
            ("RISING", "x"),
        ],
        "country_directory": _make_country_directory(rng),
        "announced_turns": _make_announcements(rng),
        "panel_revisions": _make_revisions(rng),
        "quarterly_measures": _make_measures(rng),
        "monthly_unadjusted": _make_monthly_panel(rng),
        "raw_observations": _make_releases(rng),
        **_make_download_tables(rng),
        **_make_order_tables(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_cyclical_rates(rng: random.Random, length: int) -> list[float]:
    phase = rng.choice([0.0, 0.3, 2.5])
    return [
        round(6 + 2 * math.sin(i / 2.2 + phase) + rng.gauss(0, 0.3), 1)
        for i in range(length)
    ]


def _timestamp_from_offset(days: float) -> datetime:
    return datetime(2005, 1, 1, tzinfo=UTC) + timedelta(days=days)


def _month_from_offset(months: int) -> date:
    return date(2000 + months // 12, months % 12 + 1, 1)


def _make_parameters(rng: random.Random) -> list[tuple]:
    rows = [
        (name, 1.0, None)
        for name in [
            *INVALID_PARAMETERS,
            *EDGE_CASE_SERIES,
            "newcomer",
            "no_data",
            None,
        ]
    ]
    rows += [(name, *params) for name, params in INVALID_PARAMETERS.items()]
    rows += [(name, rng.choice([0.5, 0.8, 1.0]), None) for name in CYCLICAL_COUNTRIES]
    return [(7 * i - 20, *row) for i, row in enumerate(rows)]


def _make_country_directory(rng: random.Random) -> list[tuple]:
    parents = dict.fromkeys([*EDGE_CASE_NAMES, *EDGE_CASE_SERIES])
    parents |= dict.fromkeys(
        [*SIBLING_COUNTRIES, *EDGE_CASE_NAMES[6:10], "constant", "holes"],
        "absent_parent",
    )
    parents |= dict(zip(NESTED_COUNTRIES, [None, *NESTED_COUNTRIES], strict=False))
    circular_parents = [
        "own_parent",
        "own_parent",
        "pair_b",
        "pair_a",
        "ring_b",
        "ring_c",
        "ring_a",
        "ring_a",
    ]
    parents |= dict(zip(CIRCULAR_PARENT_COUNTRIES, circular_parents, strict=True))
    blocs = ["east", "west", None]
    sizes = [None, 0, 5, 70, 10**9]
    return [(*edge, rng.choice(blocs), rng.choice(sizes)) for edge in parents.items()]


def _make_announcements(rng: random.Random) -> list[tuple]:
    kinds = ["peak", "peak", "trough", "trough", "Peak", None]
    names = [*SIBLING_COUNTRIES, "bounded", "holes", None]
    rows = [
        (rng.choice(names), quarter(rng.randrange(62)), k, None) for k in kinds * 25
    ]
    boundary_rows = [
        ("rising", label, "peak", date(2020, 1, 1)) for label in ("2000Q1", "2014Q4")
    ]
    conflicting_rows = [
        ("falling", "2003Q1", kind, None) for kind in ("peak", "trough")
    ]
    malformed_rows = [("rising", label, "peak", None) for label in (None, "2003-Q1")]
    return rows + rows[:10] + boundary_rows + conflicting_rows + malformed_rows


def _make_revisions(rng: random.Random) -> list[tuple]:
    changes = [
        (
            rng.choice(
                [*EDGE_CASE_NAMES[:6], "bounded", "falling", "unlisted", "holes", None]
            ),
            rng.choice([*map(quarter, range(50, 64)), "2014q4", None]),
            rng.choice([1.5, 3.0, 6.0, 9.5, 12.0, None, NAN, INFINITY]),
            rng.choice(["upsert", "upsert", "upsert", "delete", "UPSERT", None]),
            _timestamp_from_offset(rng.randrange(3)),
        )
        for _ in range(400)
    ]
    changes += [
        (*row, "upsert", _timestamp_from_offset(0))
        for row in make_quarterly_rows("newcomer", THREE_PEAKS)
    ]
    changes += [
        ("shortest", quarter(i), None, "delete", _timestamp_from_offset(0))
        for i in range(4)
    ]
    rows = [(revision_id, *change) for revision_id, change in enumerate(changes)]
    return rows + rows[:40]


def _make_measures(rng: random.Random) -> list[tuple]:
    rows = []
    for name in ["", "upper", "bounded", "falling", "unlisted"]:
        rates = (
            EDGE_CASE_SERIES["falling"]
            if name == "falling"
            else _make_cyclical_rates(rng, 60)
        )
        for i, rate in enumerate(rates):
            youth_rate = rng.choice([2 * rate] * 8 + [None, NAN, -INFINITY])
            capital = None if name == "upper" or i % 2 else 1 - 0.03 * i
            rows.append(
                (name, quarter(i), rate, youth_rate, 12 - 0.001 * i * i, capital)
            )
    return rows


def _make_monthly_panel(rng: random.Random) -> list[tuple]:
    rows = []
    for name, length in {
        "": 150,
        "bounded": 120,
        "upper": 60,
        "single": 1,
        "holes": 23,
    }.items():
        for i in range(length):
            rate = (
                6 + 2 * math.sin(i / 7) + math.cos(math.pi * i / 6) + rng.gauss(0, 0.1)
            )
            youth_rate = {40: None, 41: NAN, 70: 0.0, 71: -1.0, 100: INFINITY}.get(
                i, 2 * rate
            )
            if i != 50:
                rows.append(
                    (
                        name,
                        _month_from_offset(i),
                        rate,
                        None if name == "upper" else youth_rate,
                    )
                )
    return rows


def _make_observations(rng: random.Random, length: int) -> list[tuple]:
    observations = [
        (str(_month_from_offset(i)), f"{6 + 2 * math.sin(i / 7):.1f}")
        for i in range(length)
    ]
    observations += [
        (str(_month_from_offset(rng.randrange(length))), text)
        for text in INVALID_VALUES + VALID_VALUES
    ]
    return observations + [(day, "4.0") for day in [*INVALID_DATES, " 2001-02-28 "]]


def _make_releases(rng: random.Random) -> list[tuple]:
    # Include timestamps at and just before year and week boundaries in UTC.
    day_offsets = [-1e-6, 0, 2 - 1e-6, 2, 2000, 4000, 8000]
    rows = [
        (name, series_id, *observation, _timestamp_from_offset(rng.choice(day_offsets)))
        for name, series_id in [
            ("", "a"),
            ("", ""),
            ("bounded", "a"),
            ("upper", "b"),
            ("x", "c"),
        ]
        for observation in _make_observations(rng, 150) + _make_observations(rng, 40)
    ]
    withdrawn_rows = [
        ("single", "d", "2001-01-01", v, _timestamp_from_offset(d))
        for d, v in enumerate(["4", "."])
    ]
    invalid_only_rows = [("double", "e", None, None, _timestamp_from_offset(0))]
    return rows + rows[:50] + withdrawn_rows + invalid_only_rows * 2


def _make_download_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_body(length: int) -> str:
        observations = [
            {"value": v, "note": {"a": [1]}, "date": d}
            for d, v in _make_observations(rng, length)
        ]
        return json.dumps(
            {"unit": "é", "observations": [*observations, {}]},
            indent=1,
            ensure_ascii=False,
        )

    valid_body = make_body(90)
    malformed_bodies = [
        None,
        "",
        "null",
        "[]",
        "{}",
        "<html>",
        valid_body[:-1],
        valid_body[:-40],
        valid_body + "}",
    ]
    malformed_bodies += [
        valid_body + " junk",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
    ]
    malformed_bodies += [
        '{"observations": null}',
        '{"observations": {}}',
        '{"observations": "[]"}',
    ]
    responses = [
        ("good", 1, 200, make_body(150)),
        ("good", 1, 200, make_body(140)),
        ("good", 0, 200, make_body(99)),
    ]
    responses += [
        ("good", 2, 500, valid_body),
        ("a/b c?", 0, 200, valid_body),
        ("", 0, 200, valid_body),
    ]
    responses += [
        ("emptied", 0, 200, valid_body),
        ("emptied", 1, 200, '{"observations": []}'),
    ]
    responses += [("timeout", 0, None, valid_body), ("unwanted", 0, 200, valid_body)]
    for i, body in enumerate(malformed_bodies):
        responses += [
            (f"broken_{i}", 0, 200, make_body(20)),
            (f"broken_{i}", 1, 200, body),
        ]
    payloads = [
        (fetch_id, series_id, _timestamp_from_offset(day), status, body)
        for fetch_id, (series_id, day, status, body) in enumerate(responses)
    ]
    series_ids = [
        "good",
        "good",
        "a/b c?",
        "good",
        "emptied",
        "timeout",
        "unanswered",
        "",
        None,
    ]
    series_ids += [f"broken_{i}" for i in range(len(malformed_bodies))]
    manifest = [
        *zip(CYCLICAL_COUNTRIES, series_ids, strict=False),
        ("bounded", "good"),
        ("unlisted", "good"),
    ]
    return {"series_manifest": manifest, "series_payloads": payloads + payloads[:5]}


def _make_order_tables(rng: random.Random) -> dict[str, list[tuple]]:
    prices = [None, NAN, INFINITY, 0.125, -0.375]
    orders = [
        (
            rng.choice([1, 2, 3, 4, 5, 6, None]),
            rng.choice([*prices, *(round(rng.uniform(1, 9), 3) for _ in range(20))]),
            rng.choice(
                [
                    None,
                    *(
                        datetime(1995 + i // 4, 3 * (i % 4) + 3, 30, 23)
                        for i in range(24)
                    ),
                ]
            ),
        )
        for _ in range(600)
    ]
    customers = [(1, 0), (2, 0), (3, 1), (4, None), (5, 9)]
    return {
        "orders": orders,
        "customer": customers,
        "nation": [(0, "NORTH"), (1, "SOUTH")],
    }
