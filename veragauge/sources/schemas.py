"""Schema definitions for the input tables. Timestamps are timezone-naive UTC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "generated_prices": (
        "run_id bigint, area string, month string, model string, price_usd bigint, "
        "source string, source_used boolean, inserted_at timestamp_ntz"
    ),
    "actual_prices": (
        "area string, month string, actual_price_usd decimal(12,2), data_source string, "
        "loaded_at timestamp_ntz"
    ),
    "area_map": "sheet_column string, area string",
    "price_specs": (
        "request_id bigint, run_id bigint, model string, area string, start_month string, "
        "end_month string, requested_at timestamp_ntz"
    ),
    "price_responses": (
        "request_id bigint, run_id bigint, model string, area string, start_month string, "
        "end_month string, requested_at timestamp_ntz, response string, source_used boolean, "
        "call_error string, received_at timestamp_ntz"
    ),
    "price_payloads": (
        "payload_id bigint, body string, source_used boolean, received_at timestamp_ntz"
    ),
    "quality_audit": (
        "log_id bigint, run_id bigint, model string, area string, check_name string, "
        "records_checked bigint, records_failed bigint, failure_rate decimal(7,4), "
        "severity string, logged_at timestamp_ntz"
    ),
    "reviews": (
        "review_id bigint, run_id bigint, model string, movie_title string, rating_raw string, "
        "review_text string, inserted_at timestamp_ntz"
    ),
    "review_responses": (
        "request_id bigint, batch_id bigint, model string, movie_title string, response string, "
        "call_error string, received_at timestamp_ntz"
    ),
    "review_payloads": "payload_id bigint, body string, received_at timestamp_ntz",
    "movies": "link string, movie_title string, ordinal bigint, genres string, release_date date",
    "critic_reviews": "ordinal bigint, link string, review_score string, review_text string",
    "model_registry": (
        "model string, family string, quantization string, writes_prices boolean, "
        "writes_reviews boolean"
    ),
}

# Maps column aliases used by migrated tables or external databases to their canonical names.
COLUMN_ALIASES = {
    "version": "model",
    "median_price_usd": "price_usd",
    "movie_id": "review_id",
    "ratings": "rating_raw",
}

SHEET_SOURCE = "median price sheet"

# Stored prices and reviews include lineage columns, which make replays idempotent.
LINEAGE_SCHEMAS = {
    "generated_prices": "request_id bigint, payload_id bigint",
    "reviews": "request_id bigint, batch_id bigint, payload_id bigint, element_index int",
}

_NOW = "convert_timezone('UTC', localtimestamp())"
# Default SQL expressions for the columns that a writer may omit.
_DEFAULTS = {
    "data_source": f"'{SHEET_SOURCE}'",
    "severity": "'info'",
    **dict.fromkeys(["inserted_at", "loaded_at", "logged_at"], _NOW),
    **dict.fromkeys(["request_id", "batch_id", "payload_id", "element_index"], "NULL"),
}


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select exactly the columns of ``schema``, in order, and cast them to its types.

    Missing timestamp, data source, severity and lineage columns are filled from ``_DEFAULTS``.
    """
    missing_defaults = {
        name: expr for name, expr in _DEFAULTS.items() if name not in df.columns
    }
    filled_df = df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in missing_defaults.items())
    )
    return filled_df.select(
        *(F.col(field.name).cast(field.dataType) for field in to_struct_type(schema))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)
