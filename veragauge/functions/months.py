"""Month label parsing and calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Two-digit years at or above this value are parsed as 19xx.
_CENTURY_PIVOT = 69

_MONTH_KEY_PATTERN = r"[0-9]{4}-(?:0[1-9]|1[0-2])"
_MONTH_NAME_PATTERN = "(?i:" + "|".join(name[:3] for name in MONTH_NAMES) + ")"
_NUMERIC_LABEL_PATTERN = rf"\A(?!0000){_MONTH_KEY_PATTERN}(?:-[0-9]{{2}})?\z"
_NAMED_LABEL_PATTERN = rf"\A(?:{_MONTH_NAME_PATTERN}-(?!0000)(?:[0-9]{{4}}|[0-9]{{2}})|[0-9]{{1,2}}-{_MONTH_NAME_PATTERN})\z"


def is_month(text: Column) -> Column:
    """Return whether ``text`` is exactly a valid ``YYYY-MM``."""
    return text.rlike(rf"\A{_MONTH_KEY_PATTERN}\z")


def month_index(month: Column) -> Column:
    """Convert a ``YYYY-MM`` to a sequential month index; null for invalid input."""
    year = month.substr(1, 4).try_cast("int")
    month_number = month.substr(6, 2).try_cast("int")
    return F.when(is_month(month), year * 12 + month_number - 1)


def month_at(index: Column) -> Column:
    """Convert a month index to ``YYYY-MM``; the inverse of :func:`month_index`."""
    return _month_key(F.floor(index / 12), index % 12 + 1)


def month_of(moment: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return _month_key(F.year(moment), F.month(moment))


def month_start(month: Column) -> Column:
    """Return the first day of a ``YYYY-MM`` month as a date."""
    return month.try_cast("date")


def month_name(month_number: Column) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return F.elt(month_number, *map(F.lit, MONTH_NAMES))


def read_month(label: Column) -> Column:
    """Parse a spreadsheet month label into ``YYYY-MM``, or null if it is not a valid date.

    Supported formats are ``Jan-1990``, ``Jan-90``, ``9-Sep`` (year first), ``1990-01`` and
    ``1990-01-15``. Case and leading or trailing spaces are ignored.
    """
    text = F.trim(label)
    year_digits = F.regexp_extract(text, "[0-9]+", 0)
    year = year_digits.try_cast("int")
    century = (
        F.when(F.length(year_digits) == 4, 0)
        .when(year >= _CENTURY_PIVOT, 1900)
        .otherwise(2000)
    )
    abbreviations = F.lit([name[:3].lower() for name in MONTH_NAMES])
    month_number = F.array_position(
        abbreviations, F.lower(F.regexp_extract(text, _MONTH_NAME_PATTERN, 0))
    )
    return F.when(
        text.rlike(_NAMED_LABEL_PATTERN), _month_key(year + century, month_number)
    ).when(text.rlike(_NUMERIC_LABEL_PATTERN), month_of(text.try_cast("date")))


def clock_stamp(moment: Column) -> Column:
    """Encode a timestamp as the integer ``yyyyMMddHHmmss``, the format used to identify runs."""
    encoded = F.year(moment).cast("bigint")
    for extract_field in (F.month, F.dayofmonth, F.hour, F.minute, F.second):
        encoded = encoded * 100 + extract_field(moment)
    return encoded


def utc_now() -> Column:
    """Return the current query time in UTC as a TIMESTAMP_NTZ, like all stored timestamps."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def _month_key(year: Column, month_number: Column) -> Column:
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(month_number.cast("string"), 2, "0"),
    )
