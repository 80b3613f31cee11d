"""Column expressions shared by the jobs.

Everything here builds JVM-side expressions (no Python UDFs), so the work
stays inside whole-stage code generation and is safe on dirty input: parsing
uses regular expressions and ``try_*`` functions that yield NULL instead of
raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Taxi payment codes and their report labels.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# 'year-month-day hour:minute:second' with one- or two-digit fields after the
# four-digit year and no fraction.
_TIMESTAMP_TEXT = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):([0-5]?\d)\z"
# An optionally signed integer, surrounding spaces allowed.
_INTEGER_TEXT = r"^ *[+-]?\d+ *\z"
# An optionally signed decimal number in plain notation (no exponent,
# no thousands separator); 'nan' and 'inf' do not match.
_DECIMAL_TEXT = r"^ *[+-]?(\d+(\.\d*)?|\.\d+) *\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_text(c: str | Column) -> Column:
    """Parse 'yyyy-M-d H:m:s' text to TIMESTAMP_NTZ; NULL when invalid.

    One regular expression checks the shape (four-digit year, one- or
    two-digit other fields, no fraction, seconds up to 59); impossible dates
    and times (Feb 30, hour 24) give NULL. The type has no time zone, so the
    result is the same in every session.
    """
    c = col_of(c)
    return F.when(c.rlike(_TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def is_integer_text(c: str | Column) -> Column:
    """True when the text is a plain integer of any size, spaces around it allowed."""
    return F.coalesce(col_of(c).rlike(_INTEGER_TEXT), F.lit(False))


def parse_int_text(c: str | Column) -> Column:
    """Text to INT after trimming spaces; NULL unless it is a plain integer that fits."""
    c = col_of(c)
    return F.when(is_integer_text(c), F.trim(c).try_cast("int"))


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is a finite decimal number in plain notation."""
    return F.coalesce(col_of(c).rlike(_DECIMAL_TEXT), F.lit(False))


def parse_decimal_text(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Text to DECIMAL(precision, scale); NULL unless a finite plain number."""
    c = col_of(c)
    return F.when(is_decimal_text(c), F.trim(c).try_cast(f"decimal({precision},{scale})"))


def parse_double_text(c: str | Column) -> Column:
    """Text to DOUBLE; NULL for blank, junk or non-finite values."""
    c = col_of(c)
    return F.when(is_decimal_text(c), F.trim(c).try_cast("double"))


def decode_payment(code: str | Column) -> Column:
    """Payment code (int) to its label; NULL for codes outside 1-6."""
    pairs = []
    for key, label in PAYMENT_LABELS.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), col_of(code))


def whole_seconds(start: str | Column, end: str | Column) -> Column:
    """Seconds between two timestamps without a time zone, rounded down."""
    gap = col_of(end) - col_of(start)
    part = lambda unit: F.extract(F.lit(unit), gap)
    return F.floor(part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")).cast("int")


def month_bucket(ts: str | Column) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM' text."""
    return F.date_format(col_of(ts), "yyyy-MM")


def iso_weekday(d: str | Column) -> Column:
    """ISO weekday of a date: Monday = 1 ... Sunday = 7."""
    return F.weekday(col_of(d)) + 1


def year_range(ts: str | Column, year: int) -> Column:
    """Half-open range test for one calendar year (prunes like a range)."""
    c = col_of(ts)
    start = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return (c >= start) & (c < end)


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of integers or decimals for a positive divisor."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def mean_cents_half_up(sum_cents: Column, count: Column) -> Column:
    """Mean of an exact sum in cents (with fractions) in whole cents, halves up."""
    return floor_div(sum_cents * 2 + count.cast("long"), count.cast("long") * 2)


def cents_to_decimal(cents: Column, precision: int = 18) -> Column:
    """Integer cents to DECIMAL(precision, 2)."""
    return (cents.cast(f"decimal({precision},0)") / 100).cast(f"decimal({precision},2)")


def format_two_decimals(amount: Column) -> Column:
    """A DECIMAL amount printed with exactly two decimals ('0.00').

    Decimal-to-text keeps the scale, so 0 prints as '0.00' and 2.5 as '2.50'.
    """
    return amount.cast("decimal(20,2)").cast("string")


def mask_middle(c: str | Column, keep_head: int = 4, hidden: int = 8,
                mask_char: str = "X") -> Column:
    """Replace characters keep_head+1 .. keep_head+hidden with a fixed mask.

    Characters are code points; strings shorter than the window still get the
    whole mask, and NULL stays NULL.
    """
    c = col_of(c)
    return F.concat(F.substring(c, 1, keep_head), F.lit(mask_char * hidden),
                    F.substring(c, keep_head + hidden + 1, 2147483647))


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation that is NULL (never an error) when undefined.

    Only complete pairs count; fewer than two pairs or a constant variable
    give NULL. Built from covariance and standard deviations with
    ``try_divide`` so ANSI mode never raises a division by zero.
    """
    x, y = col_of(x), col_of(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x).cast("double"), F.when(both, y).cast("double")
    denom = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.try_divide(F.covar_samp(xs, ys), F.when(denom > 0, denom))
