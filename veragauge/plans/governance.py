"""Plans for audit logging, run quarantine and schema publishing.

Plans that write data use a temporary warehouse and do not modify the input tables.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from veragauge.jobs import audit as audit_jobs
from veragauge.jobs import ingest, reporting
from veragauge.operators import audit
from veragauge.scratch import materialize
from veragauge.sources import catalog
from veragauge.sources.inputs import read_prices, read_table, read_table_for_parsing
from veragauge.sources.warehouse import Warehouse

LEADERBOARD_QUESTION = """
    SELECT :stage AS stage, model, total_runs, total_predictions, overall_mape_pct
    FROM vw_kpi_model_leaderboard
"""


def audit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all stored runs and return the entries added to the audit log."""
    audit_log = Warehouse.temporary(spark).audit_log(
        read_table(spark, data_dir, "quality_audit")
    )
    new_entries = audit_jobs.audit_runs(
        audit_log, read_table(spark, data_dir, "generated_prices")
    )
    return new_entries.drop("logged_at")


def recent_audit(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the ``k`` most recent audit log entries."""
    return audit.recent_audit(read_table(spark, data_dir, "quality_audit"), k)


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify audit checks against the stored runs as current, stale, missing or orphaned."""
    audit_log = read_table(spark, data_dir, "quality_audit")
    return audit.reconcile(audit_log, read_table(spark, data_dir, "generated_prices"))


def migrate_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the audit log with its original schema, then migrate the copy to the newer schema."""
    entries = read_table(spark, data_dir, "quality_audit", as_written=True)
    audit_log = (
        Warehouse.temporary(spark)
        .table("quality_audit")
        .create(entries.schema, entries)
    )
    return audit_jobs.migrate_audit_log(audit_log)


def quarantine_unreliable_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreliable runs and return them for exclusion or regeneration."""
    warehouse = Warehouse.temporary(spark)
    return reporting.quarantine_unreliable_runs(
        warehouse, *read_prices(spark, data_dir)
    )


def publish_kpi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four tables and seven views to a new database and return their row counts."""
    database = _publish_to_new_database(
        Warehouse.temporary(spark), data_dir, *catalog.PUBLISHED_TABLES
    )
    return catalog.list_objects(spark, database)


def live_kpi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the published leaderboard view before and after ingesting raw price responses."""
    warehouse = Warehouse.temporary(spark)
    database = _publish_to_new_database(
        warehouse, data_dir, "generated_prices", "actual_prices"
    )
    before = materialize(
        catalog.ask(spark, database, LEADERBOARD_QUESTION, {"stage": "before"})
    )
    ingest.ingest_price_responses(
        warehouse, read_table_for_parsing(spark, data_dir, "price_responses")
    )
    return before.union(
        catalog.ask(spark, database, LEADERBOARD_QUESTION, {"stage": "after"})
    )


def _publish_to_new_database(warehouse: Warehouse, data_dir: str, *filled: str) -> str:
    """Publish ``warehouse`` to a new database, seeding the ``filled`` tables from ``data_dir``."""
    database = f"veragauge_{uuid.uuid4().hex}"
    seed_tables = {name: read_table(warehouse.spark, data_dir, name) for name in filled}
    catalog.publish_schema(warehouse, database, seed_tables)
    return database
