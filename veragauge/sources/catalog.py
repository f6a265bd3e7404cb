"""Publish tables and KPI views to the Spark catalog for ad-hoc SQL."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veragauge.operators.kpi_definitions import all_kpis
from veragauge.operators.kpis import run_kpi_query
from veragauge.sources.external import quote_literal, quote_identifier
from veragauge.sources.schemas import create_empty_df
from veragauge.sources.warehouse import Warehouse

# Maps each published table to the Warehouse method that opens or creates it.
PUBLISHED_TABLES = {
    "generated_prices": Warehouse.prices,
    "actual_prices": Warehouse.truth,
    "reviews": Warehouse.reviews,
    "quality_audit": Warehouse.audit_log,
}


def register_kpi_views(
    generated_df: DataFrame, actual_df: DataFrame, only: Collection[str] | None = None
) -> None:
    """Register ``vw_kpi_*`` temporary views over the two DataFrames without writing any data."""
    for name, sql in all_kpis("{generated}", "{actual}").items():
        if only is None or f"vw_{name}" in only:
            run_kpi_query(sql, generated_df, actual=actual_df).createOrReplaceTempView(
                f"vw_{name}"
            )


def publish_schema(
    warehouse: Warehouse,
    database: str,
    seed_data: Mapping[str, DataFrame | None] | None = None,
) -> None:
    """Register the four warehouse tables in ``database`` and create or replace the seven KPI views.

    Tables missing from the warehouse are created from ``seed_data``. Registration copies no data:
    queries read the same files that the jobs write, so the views reflect later ingests and reloads.
    Treat the catalog tables as read-only; write through the jobs or the warehouse.
    """
    spark = warehouse.spark
    quoted_db = quote_identifier(database)
    location = quote_literal(f"{warehouse.root}/catalog")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_db} LOCATION {location}")
    for name, open_table in PUBLISHED_TABLES.items():
        open_table(warehouse, (seed_data or {}).get(name)).show_in_catalog(
            database, name
        )
    for name, sql in all_kpis(
        f"{quoted_db}.generated_prices", f"{quoted_db}.actual_prices"
    ).items():
        spark.sql(f"CREATE OR REPLACE VIEW {quoted_db}.vw_{name} AS {sql}")


def ask(
    spark: SparkSession,
    database: str,
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ``sql`` in ``database``, binding ``parameters`` to its ``:name`` markers."""
    previous_db = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(quote_identifier(database))
    try:
        return spark.sql(sql, args=dict(parameters or {}))
    finally:
        spark.catalog.setCurrentDatabase(previous_db)


def list_objects(spark: SparkSession, database: str) -> DataFrame:
    """List the persistent tables and views in ``database`` with row counts, as a schema check."""
    quoted_db = quote_identifier(database)

    def get_persistent_names(object_type: str) -> set[str]:
        rows = spark.sql(f"SHOW {object_type} IN {quoted_db}").collect()
        return {name for _, name, is_temporary in rows if not is_temporary}

    views = get_persistent_names("VIEWS")
    count_dfs = [
        spark.table(f"{quoted_db}.{quote_identifier(name)}").select(
            F.lit(name), F.lit("VIEW" if name in views else "BASE TABLE"), F.count("*")
        )
        for name in sorted(get_persistent_names("TABLES") - views) + sorted(views)
    ]
    empty_df = create_empty_df(
        spark, "object_name string, object_type string, row_count bigint"
    )
    return reduce(DataFrame.union, count_dfs, empty_df)
