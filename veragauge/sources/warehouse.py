"""A directory of stored tables written by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from veragauge.scratch import scratch_folder
from veragauge.sources.schemas import LINEAGE_SCHEMAS, SCHEMAS
from veragauge.sources.tables import StoredTable


@dataclass(frozen=True)
class Warehouse:
    """The stored tables under ``root``.

    ``grain`` is the granularity of new partitioned tables. A write scans the files in the affected
    partitions, so choose ``day`` or ``hour`` if monthly partitions would hold too many files.
    """

    spark: SparkSession
    root: str
    grain: str = "month"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, deleted when Spark exits."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return a handle to the table ``name``, which need not exist yet."""
        return StoredTable(self.spark, f"{self.root}/{name}", partition_by, self.grain)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite tables concurrently, as writing small reports serially underuses the cluster.

        Returns each table's new contents. Writes are atomic per table, but not across tables.
        """

        def replace_table(name: str) -> DataFrame:
            return self.table(name).replace(tables[name])

        with ThreadPoolExecutor() as pool:
            # Each thread needs its own copy of this thread's job group and scheduler pool.
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(replace_table), name
                )
                for name in tables
            }
        return {name: future.result() for name, future in futures.items()}

    def prices(self, initial_df: DataFrame | None = None) -> StoredTable:
        """Return the generated prices table, creating it from ``initial_df`` if missing."""
        table = self.table("generated_prices", partition_by="run_id")
        return table.create(_get_schema_with_lineage("generated_prices"), initial_df)

    def truth(self, initial_df: DataFrame | None = None) -> StoredTable:
        """Return the ground-truth prices table, creating it from ``initial_df`` if missing."""
        return self.table("actual_prices").create(SCHEMAS["actual_prices"], initial_df)

    def audit_log(self, initial_df: DataFrame | None = None) -> StoredTable:
        """Return the quality audit log for price runs, creating it from ``initial_df`` if missing."""
        table = self.table("quality_audit", partition_by="run_id")
        return table.create(SCHEMAS["quality_audit"], initial_df)

    def reviews(self, initial_df: DataFrame | None = None) -> StoredTable:
        """Return the generated reviews table, creating it from ``initial_df`` if missing."""
        table = self.table("reviews", partition_by="inserted_at")
        return table.create(_get_schema_with_lineage("reviews"), initial_df)

    def quarantine(self, name: str) -> StoredTable:
        """Return the table of rejected rows and their rejection reasons for the input ``name``."""
        return self.table(f"{name}_quarantine", partition_by="received_at")


def _get_schema_with_lineage(name: str) -> str:
    return f"{SCHEMAS[name]}, {LINEAGE_SCHEMAS[name]}"
