"""Month-over-month checks on generated price series.

A series holds the prices for one run and area. It has at most one row per calendar month, so its
window partition stays small regardless of the size of the run or area.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from veragauge.functions.arithmetic import stable_dispersion
from veragauge.functions.months import month_at, month_index
from veragauge.operators.cleaning import filter_valid_rows
from veragauge.operators.pairing import join_actual_prices
from veragauge.rules import PRICE_RANGE, Bounds

_SERIES_KEYS = ["run_id", "area"]

# Minimum number of month-over-month changes needed to classify a series' pattern.
_MIN_CHANGES = 3


def find_series_gaps(
    generated: DataFrame, valid_range: Bounds = PRICE_RANGE
) -> DataFrame:
    """Find the month ranges within each series that lack a valid price and need a new request.

    ``months`` is the gap length, and ``absent_months`` counts the months that have no row at all.
    """
    indexed = generated.select(
        *_SERIES_KEYS,
        month_index(F.col("month")).alias("index"),
        F.coalesce(valid_range.holds("price_usd"), F.lit(False))
        .cast("int")
        .alias("usable"),
    ).filter("index IS NOT NULL")
    # Gaps and islands: each valid row starts a segment (``era``) whose other months form a gap.
    window = Window.partitionBy(*_SERIES_KEYS).orderBy("index")
    segments = indexed.withColumns(
        {
            "era": F.sum("usable").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "reach": F.coalesce(F.lead("index").over(window) - 1, "index"),
        }
    )
    gaps = segments.filter("usable = 0 OR reach > index").groupBy(*_SERIES_KEYS, "era")
    return gaps.agg(
        month_at(F.expr("min(index + usable)")).alias("from_month"),
        month_at(F.max("reach")).alias("to_month"),
        F.expr("max(reach) - min(index + usable) + 1 AS months"),
        F.expr("int(sum(reach - index)) AS absent_months"),
    ).drop("era")


def classify_series_patterns(generated: DataFrame) -> DataFrame:
    """Count each series' rises, falls and flat months, and classify its ``pattern``.

    Real prices are ``irregular``; ``constant_step`` and ``one_direction`` indicate formulaic output.
    """
    index = F.when(F.col("price_usd").isNotNull(), month_index(F.col("month")))
    # The number of malformed months per series is unbounded, so salt them to avoid skew.
    salt = F.when(F.col("index").isNull(), F.pmod(F.hash("month"), F.lit(1024)))
    salted = generated.withColumn("index", index).withColumn("lane", salt)
    series_window = Window.partitionBy(*_SERIES_KEYS, "lane")
    ordered_window = series_window.orderBy("index")
    change = F.col("price_usd").cast("decimal(20, 0)") - _previous_month_value(
        "price_usd", ordered_window
    )
    # A window buffers one series' changes at a time; a distinct aggregate would buffer a whole task's.
    distinct_count = F.size(F.collect_set("change").over(series_window)).cast("long")
    counts = {
        "changes": F.count("change"),
        "rises": F.count_if(F.col("change") > 0),
        "falls": F.count_if(F.col("change") < 0),
        "flats": F.count_if(F.col("change") == 0),
        "distinct_changes": F.max("distinct"),
    }
    pattern = (
        F.when(F.col("changes") < _MIN_CHANGES, "too_short")
        .when(F.col("distinct_changes") == 1, "constant_step")
        .when(F.least("rises", "falls") == 0, "one_direction")
        .otherwise("irregular")
    )
    return (
        salted.withColumn("change", change)
        .withColumn("distinct", distinct_count)
        .groupBy(*_SERIES_KEYS)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("pattern", pattern)
    )


def trend_capture(generated: DataFrame, actual: DataFrame) -> DataFrame:
    """Measure how well each model's valid prices track actual month-over-month growth."""
    joined = join_actual_prices(filter_valid_rows(generated), actual)
    window = Window.partitionBy(*_SERIES_KEYS, "model").orderBy("index")

    def compute_growth_rate(column: str) -> Column:
        previous = _previous_month_value(column, window)
        return F.try_divide(F.col(column) - previous, previous)

    growth_rates = (
        joined.withColumn("index", month_index(F.col("month")))
        .select(
            "model",
            compute_growth_rate("price_usd").alias("made"),
            compute_growth_rate("actual_cents").alias("real"),
        )
        .dropna(subset=["made", "real"])
    )
    generated_sd_sql = stable_dispersion("stddev_pop", "made")
    actual_sd_sql = stable_dispersion("stddev_pop", "real")
    return growth_rates.groupBy("model").agg(
        F.count("*").alias("moves"),
        F.expr(
            "100 * count_if(sign(made) = sign(real)) / count(*) AS direction_match_pct"
        ),
        F.expr(
            f"try_divide(covar_pop(made, real), {generated_sd_sql} * {actual_sd_sql}) AS growth_correlation"
        ),
        F.expr(f"try_divide({generated_sd_sql}, {actual_sd_sql}) AS volatility_ratio"),
    )


def _previous_month_value(column: str, window: WindowSpec) -> Column:
    """Return the value for the previous calendar month, or null if that month is missing."""
    is_consecutive = F.lag("index").over(window) == F.col("index") - 1
    return F.when(is_consecutive, F.lag(column).over(window))
