import re
import unicodedata
from datetime import date
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit, lower, struct

from termtide.functions import cells, periods
from termtide.layout import NULL_MARKERS, Layout


def input_column():
    """Return the column that holds the values passed to ``evaluate``."""
    return col("value")


def evaluate(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        row.result
        for row in sorted(df.select("place", expression.alias("result")).collect())
    ]


def assert_maps(spark, expression, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, data_type)))
        == expected
    )


def number_or_rejection_reason():
    return coalesce(
        cells.parse_whole_number(input_column()).cast("string"),
        cells.get_rejection_reason(input_column()),
    )


def test_null_markers_require_exact_match(spark):
    unchanged = {word: word for word in (" NA", "None", "Null", "na", "-", "0", " ")}
    assert_maps(
        spark,
        cells.null_if_missing(input_column()),
        dict.fromkeys([None, *NULL_MARKERS]) | unchanged,
    )


def test_null_markers_can_be_disabled(spark):
    assert_maps(
        spark,
        cells.null_if_missing(input_column(), Layout(missing_words=())),
        {"NA": "NA", "": ""},
    )


def test_volumes_are_parsed_or_rejected_with_reason(spark):
    integers = {
        "120": "120",
        "120.0": "120",
        "1.2e+2": "120",
        "1E3": "1000",
        "-5": "-5",
        "+007": "7",
        "1200e-2": "12",
    }
    edge_cases = {
        str(2**63 - 1): str(2**63 - 1),
        str(-(2**63)): str(-(2**63)),
        "0" * 99 + "1": "1",
        "0e99999999999": "0",
    }
    rejected = {
        "not_a_number": [
            "1,200",
            " 5",
            "5\n",
            "-",
            "<10",
            "1.",
            ".5",
            "1e",
            "0x10",
            "١٢",
            "Infinity",
            "5d",
        ],
        "fraction": [
            "12.5",
            "0.1",
            "1e-999999999",
            "1." + "0" * 50 + "1",
            "9" * 30 + ".5",
            "120e-2",
        ],
        "out_of_range": [
            str(2**63),
            str(-(2**63) - 1),
            "1e19",
            "1e999999999999",
            "9" * 30 + ".0",
        ],
    }
    reasons = {
        cell: reason for reason, examples in rejected.items() for cell in examples
    }
    assert_maps(spark, number_or_rejection_reason(), integers | edge_cases | reasons)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[059]{1,20}(\.[05]{1,4})?([eE][+-]?[0-2]{1,2})?", fullmatch=True
        ),
        min_size=40,
    )
)
def test_volume_parsing_matches_exact_arithmetic(spark, numerals):
    def get_expected(value: Fraction) -> str:
        return (
            "fraction"
            if value.denominator > 1
            else str(value) if -(2**63) <= value < 2**63 else "out_of_range"
        )

    assert evaluate(spark, number_or_rejection_reason(), numerals) == [
        get_expected(Fraction(numeral)) for numeral in numerals
    ]


def test_parses_period_from_volume_header(spark):
    expected = {
        "Search Volume (Nov 2021)": ("Nov", 2021, date(2021, 11, 1)),
        "💳earch Volume [DEC/1900": ("DEC", 1900, date(1900, 12, 1)),
        "Search Volume (Okt 2021)": ("Okt", 2021, None),
        "Search Volume (ſep 2021)": ("ſep", 2021, None),
        "Search Volume (Nov 1899)": ("Nov", 1899, None),
        "Search Volume (Nov 21)": ("Nov", None, None),
        "Search Volume (Nov ２０２１)": ("Nov", None, None),
        "Search Volume (N": ("N", None, None),
        "Volume": ("", None, None),
        None: (None, None, None),
    }
    assert_maps(
        spark, struct(*periods.header_period(input_column()).values()), expected
    )


def test_parses_serials_in_1900_and_1904_date_systems(spark):
    invalid_serials = dict.fromkeys([None, "1 Nov", " 5", "1e300", "9999999"])
    serials_1900 = {
        "1": date(1900, 1, 1),
        "59": date(1900, 2, 28),
        "61": date(1900, 3, 1),
        "44501.99": date(2021, 11, 1),
    }
    assert_maps(
        spark,
        periods.date_from_serial(input_column(), lit(False)),
        serials_1900 | invalid_serials,
    )
    serials_1904 = {"0": date(1904, 1, 1), "4.3039E4": date(2021, 11, 1)}
    assert_maps(
        spark, periods.date_from_serial(input_column(), lit(True)), serials_1904
    )


def test_date_serial_round_trip(spark):
    dates = [
        date(1850, 5, 5),
        date(1900, 1, 1),
        date(1900, 2, 28),
        date(1900, 3, 1),
        date(9999, 12, 31),
    ]
    round_trip = periods.date_from_serial(
        periods.serial_from_date(input_column()).cast("string"), lit(False)
    )
    assert evaluate(spark, round_trip, dates, "date") == dates


def test_lowercasing_follows_unicode_and_preserves_whitespace(spark):
    assert_maps(
        spark,
        lower(input_column()),
        {word: word.lower() for word in ("İSTANBUL", "ΟΔΟΣ", " Padded ")},
    )
