"""Test column expressions against Python reference results. All malformed inputs are synthetic."""

import random
import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, collect_list, map_from_entries, struct, transform

from tests.support import collect_rows
from ticketloom.functions import csv_text, dates, months, numbers, text
from ticketloom.functions.exact_mean import band_sum, magnitude_band, rounded_mean
from ticketloom.functions.labels import PRIORITY, SLA_FLAG, STATE
from ticketloom.functions.rounding import (
    RoundingMode,
    high_precision_ratio,
    round_decimal,
    rounded_ratio,
)
from ticketloom.session import temporary_settings

LONG_MAX = 2**63 - 1


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Yield a helper that asserts an expression maps each key of a dictionary to its value."""

    def assert_mapping(build_expr, expected: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        assert (
            dict(collect_rows(df.select("value", build_expr(col("value"))))) == expected
        )

    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_mapping


def test_strip_removes_all_leading_and_trailing_whitespace(check):
    padded = {f"{space}a{space}b{space}": f"a{space}b" for space in text.WHITESPACE}
    unchanged = {
        value: value for value in [None, "", "à", "~x", "\u200bx", "x\x00", "😀"]
    }
    check(text.strip, padded | unchanged | {"x\xa0": "x", " \t\n": ""})


def test_ascii_upper_preserves_non_ascii_letters(check):
    check(text.ascii_upper, {"net": "NET", "télé ßı": "TéLé ßı", "": "", None: None})


def test_label_standardization_ignores_case_and_falls_back_to_default(check):
    check(
        PRIORITY.standardize,
        {
            "p1": "1 - Critical",
            "2 - HIGH": "2 - High",
            "Moderate": "Unknown",
            None: "Unknown",
        },
    )
    check(STATE.standardize, {"ON HOLD": "On Hold", "Cancelled": "Unknown"})
    check(SLA_FLAG.standardize, {"yes": "Yes", "NO": "No", "Y": None, None: None})


def test_integer_prefix(check):
    check(
        numbers.integer_prefix,
        {"3.7": 3, "3 mo": 3, "\t-4x": -4, "+5": 5, "1e3": 1, "0" * 30 + "7": 7}
        | {"": 0, "M3": 0, "- 3": 0, "\xa03": 0, "٣": 0, None: None}
        | {str(LONG_MAX + 1): LONG_MAX, " -" + "9" * 25: -LONG_MAX - 1},
    )


def test_decimal_prefix(check):
    check(
        numbers.decimal_prefix,
        {
            "12h": 12.0,
            "9,5": 9.0,
            " 1.5E+01x": 15.0,
            "1e": 1.0,
            ".5": 0.5,
            "-3.": -3.0,
            "3d": 3.0,
        }
        | {
            "N/A": 0.0,
            "NaN": 0.0,
            "~4": 0.0,
            ".": 0.0,
            "1e999": float("inf"),
            None: None,
        },
    )


def test_truncated_number_is_exact(check):
    def compute_expected(value: str) -> int:
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value):
            return 0
        return (
            int(Decimal(value)) if -LONG_MAX - 2 < Decimal(value) < LONG_MAX + 1 else 0
        )

    rng = random.Random(0)
    inputs = [
        "".join(rng.choices("00123999.e-+", k=rng.randrange(1, 8))) for _ in range(3000)
    ]
    inputs += ["2." + "9" * 40, f"{LONG_MAX}.9", f"{LONG_MAX + 1}", f"{-LONG_MAX - 1}"]
    inputs += ["3 mo", "NaN"]
    inputs += [
        "9.223372036854775807e18",
        "1e-999999999",
        "1e999999999999",
        "0." + "0" * 50 + "7e51",
    ]
    check(
        numbers.truncated_number,
        {value: compute_expected(value) for value in inputs} | {None: 0},
    )


def test_parse_time_matches_strptime(check):
    formats = [
        re.sub("y+|[MdHms]", lambda match: "%" + match[0][0].translate(to_python), fmt)
        for to_python in [str.maketrans("yMms", "YmMS")]
        for fmt in dates.DATE_FORMATS
    ]

    def parse_with_strptime(value: str) -> datetime | None:
        for fmt in formats:
            try:
                return datetime.strptime(value, fmt)
            except ValueError:
                continue
        return None

    rng = random.Random(0)

    def generate_field(match: re.Match) -> str:
        if match[0] == "%Y":
            return rng.choice(
                ["2024", "2025", "2025", "0001", "1582", "9999", "0000", "25"]
            )
        return str(
            rng.choice([0, 1, 2, 3, 9, 10, 12, 13, 23, 24, 29, 31, 59, 60])
        ).zfill(rng.choice([1, 2, 2, 2, 2, 2, 2, 3]))

    templates = [
        *formats,
        "%d-%m-%Y %H:%M",
        "%Y-%m-%dT%H:%M:%S",
        "%d/%m/%Y \t\xa0%H:%M",
        "%Y-%m",
    ]
    inputs = [
        re.sub("%.", generate_field, rng.choice(templates)) for _ in range(10_000)
    ]
    inputs += [
        "2025-03-09 02:30:00",
        "2025-01-01 10:00:0Z",
        "2025-01-01\n",
        "today",
        "",
    ]
    expected = {value: parse_with_strptime(value) for value in inputs}
    assert sum(timestamp is not None for timestamp in expected.values()) > 500
    check(dates.parse_time, expected)


def test_parse_time_accepts_custom_formats(check):
    check(
        lambda value: dates.parse_time(value, ["dd.MM.yyyy", "yyyy-M-dTH:m"]),
        {"04.03.2025": datetime(2025, 3, 4), "4.3.2025": None, "04x03x2025": None}
        | {"2025-3-4T9:05": datetime(2025, 3, 4, 9, 5)}
        | {"2025-03-04T09:05": datetime(2025, 3, 4, 9, 5)},
    )


def test_rewrite_as_iso_matches_patterns_without_validating_values(check):
    check(
        lambda value: dates.rewrite_as_iso(value, dates.OPENED_AT_FORMATS),
        {
            "04/03/2023 09:30": "2023-03-04 09:30:00",
            "04-03-2023": "2023-04-03 00:00:00",
            "2023/03/04 09:30": "2023-03-04 09:30:00",
            "2025-13-41": "2025-13-41 00:00:00",
            "a😀-\nd-efgh": "efgh-a😀-\nd 00:00:00",
            "04/03/2023": None,
            " 2023-03-04": None,
        },
    )


def test_read_iso_accepts_only_valid_zero_padded_timestamps(check):
    check(
        dates.read_iso,
        {
            "2024-02-29": datetime(2024, 2, 29),
            "2024-02-29T10:05  ": datetime(2024, 2, 29, 10, 5),
        }
        | dict.fromkeys(["2025-02-29", "2024-02-29 24:00", "0000-01-01"])
        | dict.fromkeys(["2024-2-9", " 2024-02-29"]),
    )


def test_month_label_to_index_round_trip(check):
    check(
        lambda label: months.index_to_label(months.label_to_index(label)),
        {label: label for label in ["0001-01", "2024-12", "2025-01", "9999-12"]}
        | dict.fromkeys(["0000-00", "0000-05", "2024-13", "2024-1", "soon", None]),
    )


def test_split_fields_enforces_strict_csv_quoting(check):
    long_field = 'x"' * 20_000
    check(
        lambda line: transform(csv_text.split_fields(line), csv_text.unquote),
        {
            "a,,b,": ["a", "", "b", ""],
            '"a,""b""", c,""': ['a,"b"', " c", ""],
            '""""': ['"'],
        }
        | {'"' + long_field.replace('"', '""') + '"': [long_field]}
        | dict.fromkeys(['a"b', '"a" ,b', ' "a"', '"a', '"a"b"']),
    )


@pytest.mark.parametrize("ties", RoundingMode)
def test_rounded_ratio_is_exact(spark, ties):
    def compute_expected(numerator: int, denominator: int) -> float | None:
        if denominator == 0:
            return None
        tenths = Fraction(10 * abs(numerator), denominator)
        rounded_tenths = (
            round(tenths)
            if ties is RoundingMode.TO_EVEN
            else int(tenths + Fraction(1, 2))
        )
        return (rounded_tenths if numerator >= 0 else -rounded_tenths) / 10

    pairs = [(n, d) for n in range(-60, 61) for d in range(41)] + [
        (10**16 + 1, 4 * 10**16)
    ]
    df = spark.createDataFrame(pairs, "n long, d long")
    result = collect_rows(df.select("n", "d", rounded_ratio(col("n"), col("d"), ties)))
    assert [repr(row) for row in result] == [
        repr((n, d, compute_expected(n, d))) for n, d in pairs
    ]


def test_doubles_are_rounded_by_decimal_representation(check):
    check(
        lambda x: round_decimal(x, RoundingMode.TO_EVEN),
        {0.15: 0.2, 0.25: 0.2, -2.45: -2.4},
        "double",
    )
    check(
        lambda x: round_decimal(x, RoundingMode.AWAY_FROM_ZERO),
        {0.15: 0.2, 0.25: 0.3, -2.45: -2.5},
        "double",
    )


def compute_group_means(spark, groups: list[list], n_partitions: int) -> list:
    rows = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    df = spark.createDataFrame(rows, "name long, value double").repartition(
        n_partitions
    )
    bands_df = df.groupBy("name", magnitude_band("value")).agg(
        band_sum("value").alias("sum")
    )
    sums_by_band = map_from_entries(collect_list(struct("band", "sum"))).alias("sums")
    means_df = (
        bands_df.groupBy("name")
        .agg(sums_by_band)
        .orderBy("name")
        .select(rounded_mean("sums"))
    )
    return [mean for (mean,) in collect_rows(means_df)]


def test_mean_is_exact_for_extreme_values(spark):
    cases = [
        ([0.1, 0.2, 0.15], 0.2),
        ([1e300, 1e300], 1e300),
        ([1.7e308] * 3, 1.7e308),
        ([float("inf"), 1.0], float("inf")),
        ([None], None),
        ([1e18, 30.0, -1e18], 10.0),
        ([1e300, 0.3, -1e300, None], 0.1),
        ([0.1, -5e-324], 0.0),
        ([-0.1, 0.0], -0.1),
        ([-0.1, 1e-200], 0.0),
    ]
    assert compute_group_means(spark, [group for group, _ in cases], 3) == [
        mean for _, mean in cases
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_mean_matches_rational_arithmetic_across_magnitudes(spark, partitions):
    rng = random.Random(0)

    def generate_values(min_exponent: int, max_exponent: int) -> list[float]:
        return [
            float(f"{rng.randint(-999, 999)}e{rng.randint(min_exponent, max_exponent)}")
            for _ in range(3)
        ]

    cancelling_groups = (generate_values(-9, 305) for _ in range(100))
    groups = [
        [*values, *(-value for value in values), *generate_values(-30, 9)]
        for values in cancelling_groups
    ]
    groups += [
        generate_values(-3, -1) + [rng.uniform(-1, 1)] * (n % 2) for n in range(200)
    ]

    def compute_expected(group: list[float]) -> float:
        mean = sum(Fraction(repr(value)) for value in group) / len(group)
        return int(mean * 10 + Fraction(1 if mean > 0 else -1, 2)) / 10

    assert compute_group_means(spark, groups, partitions) == list(
        map(compute_expected, groups)
    )


def test_high_precision_ratio_distinguishes_ratios_equal_as_doubles(spark):
    n = 10**12
    assert (n - 1) / n == (n - 2) / (n - 1)
    ratios_df = spark.range(n - 1, n + 1).select(
        high_precision_ratio(col("id") - 1, col("id"))
    )
    assert ratios_df.distinct().count() == 2
