import hashlib
import random
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr, lit, struct

from lossbook.functions import dates, money
from lossbook.functions.columns import floor_and_flag, surrogate_key
from lossbook.functions.text import blank_to_null, clean_code
from tests.support import make_df


def evaluate_expression(spark, schema, rows, expression):
    """Evaluate the expression for each row and return the results as strings, in input order."""
    indexed_df = make_df(
        spark, f"n int, {schema}", [(n, *row) for n, row in enumerate(rows)]
    )
    return [
        row[0]
        for row in indexed_df.orderBy("n").select(expression.cast("string")).collect()
    ]


def test_parse_date_accepts_only_three_supported_formats(spark):
    valid = [
        "2020-01-05",
        "2020-1-5",
        "2020/01/05",
        "1/5/2020",
        "01/05/2020",
        "\xa0 2020/1/5 ",
    ]
    invalid = [
        *(
            None,
            "",
            "TBD",
            "2020",
            "2020-01",
            "20200105",
            "01/05/20",
            "5.1.2020",
            "2020-1/5",
        ),
        *(
            "2020-02-30",
            "2021-02-29",
            "13/01/2020",
            "0000-01-01",
            "12020-01-05",
            "２０２０-01-05",
        ),
        *("2020-01-05 00:00:00", "2020-01-05T", "2020-01-05\n", "\t2020-01-05"),
    ]
    rows = [(text,) for text in valid + invalid]
    expected = ["2020-01-05"] * len(valid) + [None] * len(invalid)
    assert (
        evaluate_expression(spark, "x string", rows, dates.parse_date("x")) == expected
    )


def test_text_cleaning_trims_only_spaces_and_non_breaking_spaces(spark):
    rows = [("\xa0é b ",), ("\ta",), (" \xa0",), (None,)]
    assert evaluate_expression(spark, "x string", rows, clean_code("x")) == [
        "É B",
        "\tA",
        "",
        None,
    ]
    assert evaluate_expression(spark, "x string", rows, blank_to_null("x")) == [
        "é b",
        "\ta",
        None,
        None,
    ]


def test_surrogate_key_hashes_columns_cast_to_string(spark):
    schema = "a string, b date, c timestamp_ntz, d int"
    rows = [("Pé", "2025-03-09", "2025-03-09 02:30:00", None)]
    expected = hashlib.md5(
        "Pé|2025-03-09|2025-03-09 02:30:00|_null_".encode()
    ).hexdigest()
    assert evaluate_expression(
        spark, schema, rows, surrogate_key("a", "b", "c", "d")
    ) == [expected]


def test_floor_and_flag_preserves_null(spark):
    value_and_flag = struct(*floor_and_flag("x", lit(0)))
    assert evaluate_expression(
        spark, "x int", [(-1,), (0,), (None,)], value_and_flag
    ) == [
        "{0, true}",
        "{0, false}",
        "{null, null}",
    ]


def test_cents_to_dollars_is_exact(spark):
    rows = [(-1,), (999_999_999_999_999_999,), (2**63 - 1,), (None,)]
    assert evaluate_expression(
        spark, "x bigint", rows, money.cents_to_dollars("x")
    ) == [
        "-0.01",
        "9999999999999999.99",
        None,
        None,
    ]


def test_prorate_cents_matches_exact_fraction_arithmetic(spark):
    rng = random.Random(1)
    denominators = [rng.choice([1, 2, 30, 31, 3_000_000]) for _ in range(500)]
    bounds = [rng.choice([10, 10**5, 10**18 - 1]) for _ in denominators]
    rows = [
        (rng.randint(-bound, bound), rng.randint(0, denominator), denominator)
        for bound, denominator in zip(bounds, denominators, strict=True)
    ]

    def prorate_exactly(cents, numerator, denominator):
        magnitude = int(Fraction(abs(cents) * numerator, denominator) + Fraction(1, 2))
        return str(magnitude if cents > 0 else -magnitude)

    prorated = money.prorate_cents(col("c"), col("p"), col("w"))
    assert evaluate_expression(spark, "c bigint, p int, w int", rows, prorated) == [
        prorate_exactly(*row) for row in rows
    ]


def test_ratio_rounds_half_away_from_zero_and_returns_null_on_error(spark):
    schema = "a decimal(18,2), b decimal(18,2)"
    rows = [
        ("1.00", "32.00"),
        ("-1.00", "32.00"),
        ("1.00", "0"),
        ("10000.00", "0.01"),
        (None, "1"),
    ]
    ratios = evaluate_expression(spark, schema, rows, money.ratio("a", "b"))
    assert ratios == ["0.0313", "-0.0313", None, None, None]
    assert evaluate_expression(
        spark, schema, rows[:1], money.ratio("a", "b", expr("0.5"))
    ) == ["-0.4688"]
    assert evaluate_expression(
        spark, schema, rows[1:3], money.safe_divide("a", "b")
    ) == ["-0.03125", None]


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        (
            "2024-01-31",
            "2024-04-30",
            ["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30"],
        ),
        ("2024-12-01", "2025-01-05", ["2024-12-31", "2025-01-31"]),
        ("2025-02-01", "2025-01-31", []),
    ],
)
def test_month_ends(spark, first, last, expected):
    month_ends = dates.month_ends(date.fromisoformat(first), date.fromisoformat(last))
    assert [
        str(day) for day in spark.range(1).select(month_ends).first()[0]
    ] == expected


def test_whole_years_uses_average_year_length(spark):
    rows = [("2024-12-31",), ("2024-12-30",), ("2026-01-01",)]
    years = dates.whole_years("x", date(2025, 12, 31))
    assert evaluate_expression(spark, "x date", rows, years) == ["0", "1", "-1"]


def test_timestamp_ntz_literal_preserves_time_in_dst_gap(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    assert (
        spark.range(1).select(dates.timestamp_ntz_literal(timestamp)).first()[0]
        == timestamp
    )
