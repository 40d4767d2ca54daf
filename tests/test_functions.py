import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tests.support import create_df
from tillhouse.functions import calendar, labels, numbers


def apply_column_function(spark, function, schema, rows):
    df = create_df(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def assert_function_results(spark, function, schema, expected):
    assert (
        dict(zip(expected, apply_column_function(spark, function, schema, expected)))
        == expected
    )


def test_parse_time_accepts_only_iso_timestamps(spark):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "  2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "2024-01-02T03:04:05.6": datetime(2024, 1, 2, 3, 4, 5, 600000),
        "9999-12-31 23:59:59.999999": datetime(9999, 12, 31, 23, 59, 59, 999999),
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "2024",
        "2024-1-2",
        "02.11.2023 13:57",
        "2023-02-29",
        "0000-01-01",
    ]
    invalid_suffixes = [
        "T",
        "\n",
        " 03:04",
        " 24:00:00",
        " 23:59:60",
        " 03:04:05Z",
        " 03:04:05.",
        " 03:04:05.1234567",
    ]
    invalid_inputs += [f"2024-01-02{suffix}" for suffix in invalid_suffixes]
    assert_function_results(
        spark,
        calendar.parse_time,
        "text string",
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_elapsed_days_counts_full_days_regardless_of_dst(spark):
    expected = {
        ("2024-01-01 22:00:00", "2024-01-03 08:00:00"): 1,
        ("2024-03-10 02:30:00", "2024-03-11 02:30:00"): 1,
        ("2024-11-02 12:00:00", "2024-11-03 11:59:59.999999"): 0,
        (None, "2024-01-01 00:00:00"): None,
    }
    assert_function_results(
        spark, calendar.elapsed_days, "start timestamp_ntz, end timestamp_ntz", expected
    )


def test_ratios_round_half_to_even_exactly(spark):
    rng = random.Random(1)
    cases = [
        (Decimal(rng.randint(-2000, 2000)) / 20, rng.randint(1, 8)) for _ in range(500)
    ]
    cases += [
        (Decimal("2500000000.01"), 10**9),
        (Decimal("3499999999.99"), 10**9),
        (Decimal(10**28), 3),
    ]
    for places in (0, 1):
        rounded = apply_column_function(
            spark,
            lambda a, n: numbers.round_ratio(a, n, places),
            "a decimal(38,2), n long",
            cases,
        )
        assert list(map(Fraction, rounded)) == [
            round(Fraction(a) / n, places) for a, n in cases
        ]


def test_amounts_are_formatted_as_whole_francs(spark):
    expected = {
        1234.5: "CHF 1,234",
        1235.5: "CHF 1,236",
        -0.4: "CHF 0",
        -1234567.51: "CHF -1,234,568",
    }
    assert_function_results(spark, numbers.chf_label, "amount decimal(38,2)", expected)


def test_rounding_doubles_tolerates_floating_point_error(spark):
    expected = {
        0.0625: 0.062,
        0.012500000000000002: 0.012,
        0.03749999999999999: 0.038,
        0.01251: 0.013,
    }
    assert_function_results(
        spark, lambda value: numbers.round_half_even(value, 3), "value double", expected
    )
    assert_function_results(
        spark,
        numbers.percent_label,
        "value double",
        {0.14: "14.0%", 0.0625: "6.2%", 1.0: "100.0%"},
    )


def test_rfm_segment_lower_bounds_are_inclusive(spark):
    segments = [
        "Lost",
        "At Risk",
        "At Risk",
        "Potential",
        "Potential",
        "Loyal",
        "Loyal",
        "Champions",
        None,
    ]
    assert_function_results(
        spark,
        labels.rfm_segment,
        "score int",
        dict(zip([3, 4, 6, 7, 9, 10, 12, 13, None], segments)),
    )


def test_is_blank_matches_javascript_trim(spark):
    blank = [
        "",
        " \t\r\n\v\f",
        "\u00a0\u3000\u2003",
        "\u2028\u2029\ufeff",
        " " * 100_000,
    ]
    non_blank = ["a", " a\n", "\u200b", "\x85", "\x1f"]
    assert_function_results(
        spark,
        labels.is_blank,
        "text string",
        {**dict.fromkeys(blank, True), **dict.fromkeys(non_blank, False)},
    )
