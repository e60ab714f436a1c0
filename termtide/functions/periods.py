"""Column expressions for months and dates. A period is represented by the first day of its month."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    date_add,
    datediff,
    floor,
    lit,
    lower,
    make_date,
    monthname,
    nullifzero,
    regexp_substr,
    substring,
    when,
)

from termtide.functions.cells import DECIMAL_PATTERN, string_array_literal
from termtide.layout import STANDARD_LAYOUT, Layout

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
FIRST_YEAR, LAST_YEAR = 1900, 9999

# Epochs of Excel's two date systems. The 1900 system counts the nonexistent 29 February 1900
# as serial 60, so lower serials fall one day later than the epoch implies.
EXCEL_EPOCH_1900 = date(1899, 12, 30)
EXCEL_EPOCH_1904 = date(1904, 1, 1)
EXCEL_LEAP_BUG_SERIAL = 60


def parse_month_number(month: Column | str) -> Column:
    """Parse a three-letter English month name (case-insensitive) as 1 to 12, or null if it is invalid."""
    position = array_position(string_array_literal(MONTHS), lower(month)).cast("int")
    return nullifzero(position)


def make_period(month: Column | str = "month", year: Column | str = "year") -> Column:
    """Build a period from a month name and a year, or return null if either is invalid."""
    year = col(year) if isinstance(year, str) else year
    valid_year = when(year.between(FIRST_YEAR, LAST_YEAR), year).cast("int")
    return make_date(valid_year, parse_month_number(month), lit(1))


def parse_header_month(header: Column, layout: Layout = STANDARD_LAYOUT) -> Column:
    """Extract the raw month name from a volume header."""
    return substring(header, layout.month_offset + 1, 3)


def parse_header_year(header: Column, layout: Layout = STANDARD_LAYOUT) -> Column:
    """Extract the year from a volume header as a bigint, or null if it isn't four digits."""
    return regexp_substr(
        substring(header, layout.year_offset + 1, 4), lit("[0-9]{4}")
    ).cast("long")


def header_period(
    header: Column, layout: Layout = STANDARD_LAYOUT
) -> dict[str, Column]:
    """Parse a volume header into ``month``, ``year`` and ``period`` columns."""
    month = parse_header_month(header, layout)
    year = parse_header_year(header, layout)
    return {"month": month, "year": year, "period": make_period(month, year)}


def format_month_name(period: Column | str) -> Column:
    """Format a period's month as a three-letter name such as ``Nov``."""
    return monthname(period)


def get_period_year(period: Column | str = "period") -> Column:
    """Return a period's year, cast to match the history's ``year`` column."""
    return F.year(period).cast("long")


def to_month_index(period: Column | str = "period") -> Column:
    """Convert a period to an index that increases by one per calendar month."""
    return F.year(period) * 12 + F.month(period) - 1


def from_month_index(index: Column) -> Column:
    """Convert an index from ``to_month_index`` back to a period."""
    return make_date((index / 12).cast("int"), index % 12 + 1, lit(1))


def split_by_calendar_month(value_col: str) -> dict[str, Column]:
    """Return one column per month name, holding ``value_col`` if the period is in that month and null otherwise."""
    return {
        name: when(F.month("period") == number, col(value_col))
        for number, name in enumerate(MONTHS, 1)
    }


def date_from_serial(cell: Column, date1904: Column) -> Column:
    """Convert an Excel date serial to a date, or null if it is non-numeric or out of range."""
    number = when(cell.rlike(DECIMAL_PATTERN), cell.try_cast("double"))
    serial = floor(when(F.abs(number) < 1e7, number)).cast("int")
    parsed_date = (
        when(date1904, date_add(lit(EXCEL_EPOCH_1904), serial))
        .when(
            serial.between(1, EXCEL_LEAP_BUG_SERIAL - 1),
            date_add(lit(EXCEL_EPOCH_1900), serial + 1),
        )
        .otherwise(date_add(lit(EXCEL_EPOCH_1900), serial))
    )
    return when(F.year(parsed_date).between(1, LAST_YEAR), parsed_date)


def serial_from_date(date_col: Column) -> Column:
    """Convert a date to an Excel serial in the 1900 date system."""
    days = datediff(date_col, lit(EXCEL_EPOCH_1900))
    return when(days.between(2, EXCEL_LEAP_BUG_SERIAL), days - 1).otherwise(days)
