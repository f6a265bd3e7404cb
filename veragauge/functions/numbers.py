"""Expressions that parse numbers from model responses, critic scores and spreadsheet cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from veragauge.functions.text import strip

_NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)?+"
_THROUGH_FIRST_NUMBER_PATTERN = rf"\A[^0-9]*+{_NUMBER_PATTERN}"


def extract_first_number_text(text: Column) -> Column:
    """Extract the first unsigned decimal number in ``text`` as a string, or null if there is none."""
    return F.regexp_substr(text, F.lit(_NUMBER_PATTERN))


def first_number(value: Column) -> Column:
    """Extract the first unsigned number from a value of any type: ``8/10`` is 8, ``-3`` is 3."""
    return extract_first_number_text(value.cast("string")).cast("double")


def is_out_of_ten(text: Column) -> Column:
    """Return whether the first number is on a ten-point scale, like ``8/10`` or ``7 out of 10``."""
    return text.rlike(
        rf"{_THROUGH_FIRST_NUMBER_PATTERN} *+(?:/|(?i:out of)) *+10(?![0-9])"
    )


def five_point_score(text: Column) -> Column:
    """Extract the first number, rescaled to five points if it has a nonzero denominator."""
    denominator_text = F.regexp_extract(
        text, rf"{_THROUGH_FIRST_NUMBER_PATTERN} *+/ *+({_NUMBER_PATTERN})", 1
    )
    denominator = F.nullif(denominator_text, F.lit("")).cast("double")
    score = first_number(text)
    return F.coalesce(F.try_divide(score, denominator) * 5, score)


def strict_score(text: Column) -> Column:
    """Parse a score formatted as ``x`` or ``x/5``; null for anything else."""
    return F.when(
        strip(text).rlike(rf"\A{_NUMBER_PATTERN}(?:/5)?\z"), first_number(text)
    )


def parse_decimal(text: Column, dtype: str = "double") -> Column:
    """Parse a plain decimal string as ``dtype``; null for input such as ``NaN`` or ``$412,500``."""
    return F.when(
        text.rlike(rf"\A *+[+-]?{_NUMBER_PATTERN} *+\z"), text.try_cast(dtype)
    )


def whole_number(text: Column) -> Column:
    """Parse an integer-valued string, such as ``765000.0`` or ``7.65e5``, as BIGINT, or else null."""
    is_plain = text.rlike(r"\A *+[+-]?[0-9]++(?:\.0++)?+ *+\z")
    is_scientific = text.rlike(
        rf"\A *+[+-]?{_NUMBER_PATTERN}[eE][+-]?[0-9]{{1,3}} *+\z"
    )
    decimal_value = text.try_cast("decimal(38, 19)")
    # Check the double too, since a tiny fraction rounds to an integer when cast to decimal.
    is_integer = (decimal_value % 1 == 0) & (text.try_cast("double") % 1 == 0)
    return F.when(is_plain, F.substring_index(text, ".", 1).try_cast("bigint")).when(
        is_scientific & is_integer, decimal_value.try_cast("bigint")
    )
