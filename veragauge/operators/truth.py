"""Transform a wide spreadsheet of ground truth prices into one validated row per area and month.

A sheet has ``line_no``, the month label ``mon_yr`` and one string column of prices per area.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veragauge.functions.arithmetic import stable_dispersion
from veragauge.functions.evaluation import evaluate_once
from veragauge.functions.months import month_at, month_index, read_month
from veragauge.functions.numbers import parse_decimal
from veragauge.operators.grouping import deduplicate_by_key
from veragauge.operators.ordering import rank_by
from veragauge.rules import PRICE_RANGE, Bounds

_LINE_COLUMNS = ("line_no", "mon_yr")


def price_columns(sheet: DataFrame) -> list[str]:
    """Return the names of the sheet's price columns."""
    return [name for name in sheet.columns if name not in _LINE_COLUMNS]


def unpivot_sheet(sheet: DataFrame) -> DataFrame:
    """Unpivot to one row per ``line_no`` and ``sheet_column``, with raw ``cell`` and parsed ``month``."""
    value_cols = [
        _quoted_column(name).cast("string").alias(name) for name in price_columns(sheet)
    ]
    with_month = sheet.withColumn("_month", evaluate_once(read_month(F.col("mon_yr"))))
    unpivoted = with_month.unpivot(
        ["line_no", "_month"], value_cols, "sheet_column", "cell"
    )
    return unpivoted.withColumnRenamed("_month", "month")


def select_series(sheet: DataFrame, sheet_column: str, area: str) -> DataFrame:
    """Extract a sheet column as the series for ``area``, dropping rows with an unparseable month.

    A cell that is not a plain number yields a null price. Prices are neither validated nor rounded.
    """
    if sheet_column not in price_columns(sheet):
        raise ValueError(f"The sheet has no price column {sheet_column!r}")
    cells = unpivot_sheet(sheet.select(*_LINE_COLUMNS, _quoted_column(sheet_column)))
    return cells.dropna(subset="month").select(
        "line_no",
        F.lit(area).alias("area"),
        "month",
        F.substring("month", 1, 4).cast("int").alias("year"),
        F.substring("month", 6, 2).cast("int").alias("month_num"),
        parse_decimal(F.col("cell")).alias("actual_price"),
    )


def validate_cells(
    sheet: DataFrame, area_map: DataFrame, valid_range: Bounds = PRICE_RANGE
) -> DataFrame:
    """Validate every cell of the mapped columns.

    ``status`` is ``empty``, ``unreadable_month``, ``non_numeric``, ``out_of_range`` or ``valid``.
    Valid cells have an ``actual_price_usd``, rounded to cents.
    """
    cells = unpivot_sheet(sheet).join(area_map, "sheet_column")
    cells = cells.withColumn("_number", parse_decimal(F.col("cell"), "decimal(38, 18)"))
    status = (
        F.when(F.coalesce("cell", F.lit("")) == "", "empty")
        .when(F.col("month").isNull(), "unreadable_month")
        .when(F.col("_number").isNull(), "non_numeric")
        .when(valid_range.holds("_number"), "valid")
        .otherwise("out_of_range")
    )
    price = F.when(F.col("status") == "valid", F.col("cell").try_cast("decimal(12, 2)"))
    validated = cells.withColumn("status", status).withColumn("actual_price_usd", price)
    return validated.drop("_number")


def build_ground_truth(cells: DataFrame) -> DataFrame:
    """Deduplicate valid cells by area and month, keeping the one with the highest ``line_no``."""
    valid_cells = cells.filter("status = 'valid'").withColumn(
        "_age", F.bitwise_not("line_no")
    )
    return deduplicate_by_key(
        valid_cells, ["area", "month"], ["_age", "sheet_column"], "first"
    ).drop("_age")


def superseded_cells(cells: DataFrame) -> DataFrame:
    """Return the valid cells that are dropped when deduplicating by area and month."""
    valid_cells = cells.filter("status = 'valid'")
    return valid_cells.join(
        build_ground_truth(cells), ["line_no", "sheet_column"], "left_anti"
    )


def load_report(cells: DataFrame, area_map: DataFrame, sheet: DataFrame) -> DataFrame:
    """Report total and per-status cell counts for each mapping, and whether it was ``skipped``."""
    statuses = ("empty", "unreadable_month", "non_numeric", "out_of_range", "valid")
    counts = cells.groupBy("sheet_column").agg(
        F.count("*").alias("cells_read"),
        *(
            F.count_if(F.col("status") == status).alias(f"cells_{status}")
            for status in statuses
        ),
    )
    mappings = area_map.withColumn(
        "skipped", ~F.col("sheet_column").isin(price_columns(sheet))
    )
    return mappings.join(counts, "sheet_column", "left").fillna(0)


def coverage_profile(sheet: DataFrame) -> DataFrame:
    """Profile each column's empty cells, non-numeric cells and price range to find sparse series."""
    cells = unpivot_sheet(sheet).withColumn("price", parse_decimal(F.col("cell")))
    empty_count = F.count_if(F.coalesce("cell", F.lit("")) == "")
    return cells.groupBy("sheet_column").agg(
        F.count("*").alias("lines"),
        empty_count.alias("null_cells"),
        (F.count("*") - empty_count - F.count("price")).alias("non_numeric_cells"),
        (empty_count / F.count("*")).alias("null_rate"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def volatility_ranking(actual: DataFrame) -> DataFrame:
    """Rank areas by the coefficient of variation of their actual prices, highest first."""
    area_stats = actual.groupBy("area").agg(
        F.count("*").alias("months"),
        F.expr("double(sum(actual_price_usd)) / count(*) AS mean_price"),
        F.expr(stable_dispersion("stddev_pop", "actual_price_usd")).alias(
            "stddev_price"
        ),
    )
    area_stats = area_stats.selectExpr(
        "*", "try_divide(100 * stddev_price, mean_price) AS cv_pct"
    )
    return rank_by(area_stats, "cv_pct", "volatility_rank", descending=True)


def impute_gaps(actual: DataFrame) -> DataFrame:
    """Fill missing months within each series by linear interpolation and flag them as ``imputed``."""
    observed = actual.select(
        "area",
        month_index(F.col("month")).alias("start"),
        F.col("actual_price_usd").cast("double").alias("base"),
    )
    window = Window.partitionBy("area").orderBy("start")
    segments = observed.withColumns(
        {
            "length": F.coalesce(
                F.lead("start").over(window) - F.col("start"), F.lit(1)
            ),
            "rise": F.coalesce(F.lead("base").over(window) - F.col("base"), F.lit(0.0)),
        }
    )
    return segments.withColumn(
        "step", F.expr("explode(sequence(0, length - 1))")
    ).select(
        "area",
        month_at(F.col("start") + F.col("step")).alias("month"),
        F.expr("base + rise * step / length AS price"),
        F.expr("step > 0 AS imputed"),
        F.expr("if(step > 0, length - 1, 0) AS gap_months"),
    )


def _quoted_column(header: str) -> Column:
    """Quote a header such as "N.E. Coast" so Spark does not parse its dots as field access."""
    return F.col("`" + header.replace("`", "``") + "`")
