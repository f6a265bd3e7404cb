"""Jobs that load the ground truth used to evaluate generated data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veragauge.functions.months import utc_now
from veragauge.operators import truth
from veragauge.operators.critics import critic_benchmark
from veragauge.scratch import materialize
from veragauge.sources.csv_files import read_csv, read_price_sheet
from veragauge.sources.schemas import SCHEMAS, SHEET_SOURCE, conform_to_schema
from veragauge.sources.warehouse import Warehouse

# Only the columns that the critic benchmark needs from its two inputs.
_MOVIE_SCHEMA = "link string, movie_title string"
_CRITIC_SCHEMA = "ordinal bigint, link string, review_score string, review_text string"


def load_ground_truth(
    warehouse: Warehouse,
    sheet_path: str,
    area_map_df: DataFrame,
    month_column: str = "mon_yr",
    source: str = SHEET_SOURCE,
) -> DataFrame:
    """Overwrite ``actual_prices`` with the valid cells of a CSV price sheet, and return it.

    ``actual_prices_load_report`` lists skipped map entries and the cells before and after
    validation. ``actual_prices_superseded`` keeps the cells dropped as area and month duplicates.
    """
    sheet_df = read_price_sheet(warehouse.spark, sheet_path, month_column)
    cells_df = materialize(truth.validate_cells(sheet_df, area_map_df))
    provenance = {"data_source": F.lit(source), "loaded_at": utc_now()}
    prices_df = truth.build_ground_truth(cells_df).withColumns(provenance)
    tables = {
        "actual_prices": conform_to_schema(prices_df, SCHEMAS["actual_prices"]),
        "actual_prices_load_report": truth.load_report(cells_df, area_map_df, sheet_df),
        "actual_prices_superseded": truth.superseded_cells(cells_df),
    }
    return warehouse.replace_tables(tables)["actual_prices"]


def load_critic_benchmark(
    warehouse: Warehouse,
    movies_path: str,
    critics_path: str,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite ``critic_benchmark`` with cleaned critic reviews joined to their movie titles.

    The movies CSV needs ``link`` and ``movie_title``; the reviews CSV needs ``link``,
    ``review_score`` and ``review_text``. ``renames`` maps headers in either input to these names.
    """
    spark = warehouse.spark
    movies_df = read_csv(spark, movies_path, _MOVIE_SCHEMA, renames=renames)
    critics_df = read_csv(
        spark, critics_path, _CRITIC_SCHEMA, renames=renames, order_column="ordinal"
    )
    return warehouse.table("critic_benchmark").replace(
        critic_benchmark(movies_df, critics_df)
    )
