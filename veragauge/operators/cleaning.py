"""Column cleaning and row filters for reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veragauge.functions.months import month_name, month_start, read_month
from veragauge.functions.text import title_key
from veragauge.rules import PRICE_RANGE, Bounds


def filter_valid_rows(
    df: DataFrame, column: str = "price_usd", bounds: Bounds = PRICE_RANGE
) -> DataFrame:
    """Keep rows whose ``column`` is non-null and within bounds. Supports predicate pushdown."""
    return df.filter(bounds.holds(column))


def filter_report(
    report: DataFrame, filters: Mapping[str, object], year: int | str | None = None
) -> DataFrame:
    """Keep rows matching the given column values and, optionally, with a ``month`` in ``year``.

    Comparisons are null-safe, so ``{"model": None}`` selects rows with a null model.
    """
    for column, value in filters.items():
        report = report.filter(F.col(column).eqNullSafe(value))
    return (
        report if year is None else report.filter(F.col("month").startswith(str(year)))
    )


def filter_by_title(reviews: DataFrame, title: str) -> DataFrame:
    """Return the reviews matching ``title``, ignoring case and surrounding whitespace."""
    return reviews.filter(title_key(F.col("movie_title")) == title_key(F.lit(title)))


def sort_report(
    report: DataFrame,
    order: Sequence[str],
    nulls_last: bool = False,
    reverse: bool = False,
) -> DataFrame:
    """Sort by keys such as ``"model"`` or ``"month desc"``; ``reverse`` inverts the whole order."""
    use_nulls_last = nulls_last != reverse
    ascending = F.asc_nulls_last if use_nulls_last else F.asc_nulls_first
    descending = F.desc_nulls_last if use_nulls_last else F.desc_nulls_first
    sort_keys = [
        (descending if key.endswith(" desc") != reverse else ascending)(
            key.removesuffix(" desc")
        )
        for key in order
    ]
    return report.orderBy(*sort_keys)


def preview(
    report: DataFrame, order: Sequence[str], n: int = 5, last: bool = False
) -> DataFrame:
    """Return the first or last ``n`` rows in :func:`sort_report` order, without a full sort."""
    return sort_report(sort_report(report, order, reverse=last).limit(n), order)


def add_calendar_fields(df: DataFrame, month_col: str = "month") -> DataFrame:
    """Add the year, month number, quarter, month name and first day of a ``YYYY-MM`` column."""
    first_day = month_start(F.col(month_col))
    return df.withColumns(
        {
            "year": F.year(first_day),
            "month_num": F.month(first_day),
            "qtr": F.quarter(first_day),
            "month_name": month_name(F.month(first_day)),
            "month_start": first_day,
        }
    )


def normalize_months(df: DataFrame, column: str = "month") -> DataFrame:
    """Build a lookup from each distinct month ``label`` to its calendar month, null if unparseable.

    Labels are aggregated first, so each is parsed once regardless of its ``records`` count.
    """
    labels = df.groupBy(F.col(column).alias("label")).agg(F.count("*").alias("records"))
    return add_calendar_fields(labels.withColumn("month", read_month(F.col("label"))))
