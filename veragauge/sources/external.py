"""Register a stored table in the Spark catalog as an external table, without copying data.

Each data directory (piece) of the stored table maps to one partition of the catalog table. These
directories are immutable, so updates only add and drop partitions, and every session that shares
the catalog sees them on its next query. Dropping an external table or partition keeps its files.
"""

from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from veragauge.files import HadoopFileSystem

PARTITION_COLUMN = "stored_piece"

_SOURCE_PROPERTY = "veragauge.source"


def quote_identifier(*identifiers: str) -> str:
    """Quote and escape a single-part or multipart SQL identifier."""
    return ".".join(
        "`" + identifier.replace("`", "``") + "`" for identifier in identifiers
    )


def quote_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for statements that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_table_registered(
    spark: SparkSession, database: str, name: str, path: str
) -> bool:
    """Return whether ``database.name`` is in the catalog and points to the table at ``path``."""
    table = quote_identifier(database, name)
    if not spark.catalog.tableExists(table):
        return False
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    return properties.get(_SOURCE_PROPERTY) == HadoopFileSystem(spark, path).address(
        path
    )


def register_external_table(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    schema: StructType,
    partition_dirs: Collection[str],
) -> None:
    """Sync the partitions of ``database.name`` with ``partition_dirs``, relative to ``path``.

    The table is created if missing and recreated if its schema has changed. Fails if the name is
    already used by a table with a different source.
    """
    table = quote_identifier(database, name)
    root = HadoopFileSystem(spark, path).address(path)
    columns = [(field.name, field.dataType.simpleString()) for field in schema]
    is_registered = is_table_registered(spark, database, name, path)
    if is_registered and spark.table(table).dtypes[:-1] != columns:
        spark.sql(f"DROP TABLE {table}")
        is_registered = False
    if not is_registered:
        columns_ddl = ", ".join(
            f"{quote_identifier(column)} {dtype}" for column, dtype in columns
        )
        spark.sql(f"""
            CREATE TABLE {table} ({columns_ddl}, {PARTITION_COLUMN} string) USING parquet
            PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {quote_literal(f"{root}/catalog")}
            TBLPROPERTIES ({quote_literal(_SOURCE_PROPERTY)} = {quote_literal(root)})
        """)

    target_partitions = {
        subdir.replace("/", "-").replace("=", "-"): subdir for subdir in partition_dirs
    }
    existing_partitions = {
        row[0].partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    if stale_partitions := existing_partitions - target_partitions.keys():
        spark.sql(
            f"ALTER TABLE {table} DROP {', '.join(map(_build_partition_spec, stale_partitions))}"
        )
    if new_partitions := target_partitions.keys() - existing_partitions:
        clauses = (
            f"{_build_partition_spec(key)} LOCATION {quote_literal(f'{root}/{target_partitions[key]}')}"
            for key in new_partitions
        )
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses)}")


def update_size_statistics(spark: SparkSession, database: str, name: str) -> None:
    """Update the table's size statistics. Without them, joins fully shuffle both sides."""
    spark.sql(
        f"ANALYZE TABLE {quote_identifier(database, name)} COMPUTE STATISTICS NOSCAN"
    )


def _build_partition_spec(key: str) -> str:
    return f"PARTITION ({PARTITION_COLUMN} = {quote_literal(key)})"
