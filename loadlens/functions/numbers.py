"""Exact arithmetic. Scores determine a ranking, so they are computed with integers rather than floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadlens.schemas import SCORE

_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return or_zero(F.sum(value))


def decimal_literal(number: float) -> Column:
    """Build a decimal literal from the string form of ``number``, so that values such as 0.07 are exact."""
    return F.lit(Decimal(str(number)))


def rounded_rate(numerator: Column, denominator: Column) -> Column:
    """Round a positive ratio half up to two decimal places and then to an integer, so 2.495 becomes 3."""
    numerator = numerator.cast("decimal(20,0)")
    denominator = denominator.cast("decimal(20,0)")
    return F.call_function(
        "div", numerator * 200 + denominator * 101, denominator * 200
    )


def min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Scale ``value`` to [0, 1], rounded half up to six decimal places. Return 0 if the bounds are equal."""
    offset = (value - min_value).cast("decimal(20,0)")
    span = (max_value - min_value).cast("decimal(20,0)")
    millionths = F.when(
        span > 0, F.call_function("div", offset * 2_000_000 + span, span * 2)
    ).otherwise(0)
    return (millionths * decimal_literal(0.000001)).cast(SCORE)


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation. Return null for anything else, including ``NaN`` and ``1d``."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_int(text: Column) -> Column:
    """Parse like :func:`parse_double`, but return null unless the value is a whole number that fits in an int."""
    number = parse_double(text)
    return F.when(number == F.rint(number), number.try_cast("int"))
