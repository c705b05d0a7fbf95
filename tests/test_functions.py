import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from cyclefloor.functions import periods
from cyclefloor.functions.exact import exact_mean, exact_quotient
from cyclefloor.functions.gaps import clamp_floor, gap_ratio
from cyclefloor.functions.parsing import (
    finite_or_null,
    is_missing,
    parse_date,
    parse_rate,
)
from cyclefloor.functions.statistics import fit_line, fit_plane
from tests.support import assert_same_rows

INFINITY = float("inf")


def assert_expression_results(spark, schema, expression, cases):
    """Assert that the expression returns the exact result for each (*inputs, expected) case."""
    df = spark.createDataFrame([case[:-1] for case in cases], schema)
    assert [value for (value,) in df.select(expression).collect()] == [
        case[-1] for case in cases
    ]


def test_parse_quarter_returns_null_for_malformed_labels(spark):
    malformed = [
        None,
        "",
        "1987Q5",
        "1987q3",
        " 1987Q3",
        "1987Q3\n",
        "987Q3",
        "１９８７Q3",
    ]
    cases = [("1987Q3", date(1987, 7, 1)), *((label, None) for label in malformed)]
    assert_expression_results(
        spark, "label string", periods.parse_quarter("label"), cases
    )


def test_quarter_arithmetic_handles_year_rollover(spark):
    next_quarter = periods.quarter_from_index(
        periods.quarter_index(periods.to_quarter("day")) + 1
    )
    assert_expression_results(
        spark,
        "day date",
        next_quarter,
        [(date(1999, 12, 31), "2000Q1"), (date(999, 4, 1), "0999Q3")],
    )


def test_weeks_start_on_monday_in_utc(spark):
    cases = [
        (datetime(2024, 1, 7, 23, 59, 59, 999_999, UTC), date(2024, 1, 1)),
        (datetime(2024, 1, 8, tzinfo=UTC), date(2024, 1, 8)),
        (datetime(1969, 12, 28, 23, 59, 59, tzinfo=UTC), date(1969, 12, 22)),
    ]
    assert_expression_results(
        spark, "instant timestamp", periods.week_start("instant"), cases
    )


def test_dates_are_parsed_strictly(spark):
    malformed = [
        None,
        "2019-02-29",
        "2020-2-29",
        "2020-02",
        "2020-02-29 10:00",
        "0000-01-01",
    ]
    cases = [(" 2020-02-29 ", date(2020, 2, 29)), *((text, None) for text in malformed)]
    assert_expression_results(spark, "text string", parse_date("text"), cases)


def test_rates_are_parsed_strictly(spark):
    malformed = [
        None,
        ".",
        "",
        "NaN",
        "1e3",
        "5,4",
        ".5",
        "5.",
        "1234567890",
        "0.1234567891",
        "5\n",
    ]
    cases = [
        (" -0.50 ", Decimal("-0.5")),
        ("+7", Decimal(7)),
        *((text, None) for text in malformed),
    ]
    assert_expression_results(spark, "text string", parse_rate("text"), cases)
    assert_expression_results(
        spark,
        "text string",
        is_missing("text"),
        [(None, True), (" . ", True), ("", False)],
    )


def test_non_finite_values_become_null(spark):
    cases = [
        (-1.5, -1.5),
        (float("nan"), None),
        (INFINITY, None),
        (-INFINITY, None),
        (None, None),
    ]
    assert_expression_results(
        spark, "value double", finite_or_null(col("value")), cases
    )


def test_exact_quotient_is_correctly_rounded_across_magnitudes(spark):
    rng = random.Random(3)
    cases = []
    for count in (1, 3, 7, 91, 10**6 + 3, 10**10 + 1):
        for digits in range(1, 23):
            for _ in range(10):
                unscaled_total = rng.randrange(
                    -(10**digits) * count, 10**digits * count
                )
                expected = Fraction(unscaled_total, count * 10**9)
                cases.append((Decimal(f"{unscaled_total}E-9"), count, float(expected)))
    assert_expression_results(
        spark, "total decimal(38,9), n bigint", exact_quotient("total", "n"), cases
    )


def test_equal_decimal_means_produce_identical_doubles(spark):
    groups = {
        "a": ["0.1", "0.2", "0.3"],
        "b": ["0.2"],
        "c": ["0.3", "0.1", None],
        "none": [None],
    }
    rows = [
        (name, text and Decimal(text))
        for name, texts in groups.items()
        for text in texts
    ]
    df = spark.createDataFrame(rows, "name string, rate decimal(18,9)")
    means = dict(df.groupBy("name").agg(exact_mean("rate")).collect())
    assert means == {"a": 0.2, "b": 0.2, "c": 0.2, "none": None}


def test_floor_is_clamped_between_zero_and_rate(spark):
    cases = [
        (3.0, 5.0, 3.0),
        (6.0, 5.0, 5.0),
        (-1.0, 5.0, 0.0),
        (2.0, -1.0, 0.0),
        (5 - 1e-12, 5.0, 5.0),
        (1e-12, 5.0, 0.0),
        (None, 5.0, None),
    ]
    assert_expression_results(
        spark,
        "curve double, rate double",
        clamp_floor(col("curve"), col("rate")),
        cases,
    )


def test_gap_ratio_handles_zero_floor(spark):
    cases = [
        (6.0, 4.0, 1.5),
        (6.0, 0.0, INFINITY),
        (-1.0, 0.0, -INFINITY),
        (0.0, 0.0, None),
        (6.0, None, None),
    ]
    assert_expression_results(
        spark, "rate double, floor double", gap_ratio(col("rate"), col("floor")), cases
    )


def test_fit_line_requires_min_pairs_and_nonzero_variance(spark):
    rows = [("line", float(x), 1.0 + 2 * x) for x in range(4)] + [("line", 9.0, None)]
    rows += [("flat", float(x), 3.0) for x in range(3)] + [
        ("upright", 1.0, 1.0 * y) for y in range(3)
    ]
    rows += [("short", 0.0, 0.0), ("short", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "name string, x double, y double")
    assert_same_rows(
        df.groupBy("name").agg(*fit_line(col("x"), col("y"), min_pairs=3)),
        [
            ("line", 4, 2.0, 1.0, 1.0),
            ("flat", 3, 0.0, 3.0, None),
            ("upright", 3, None, None, None),
            ("short", 2, None, None, None),
        ],
    )


def test_fit_plane_returns_null_for_collinear_regressors(spark):
    rows = [("free", 0.1 * i, 1.0 * i * i, 1 + 0.2 * i - 3 * i * i) for i in range(5)]
    rows += [("collinear", 0.1 * i, 0.3 * i + 1, 1.0 * i * i) for i in range(5)]
    df = spark.createDataFrame(rows, "name string, u double, v double, y double")
    assert_same_rows(
        df.groupBy("name").agg(*fit_plane(col("u"), col("v"), col("y"))),
        [("free", 5, 1.0, 2.0, -3.0), ("collinear", 5, None, None, None)],
    )
