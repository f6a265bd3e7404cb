"""Versioned Parquet tables with atomic commits.

Spark cannot merge into Parquet, and overwriting a directory loses data if the job fails midway.
Each commit therefore writes new segments (``pieces``) under ``data/``, each a directory with one
file. The commit becomes visible only when a numbered manifest under ``versions/`` lists the
segments that now make up the table. Files are never overwritten or deleted, so a DataFrame keeps
reading the snapshot it was created from.

Concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from veragauge.files import HadoopFileSystem
from veragauge.functions.months import clock_stamp
from veragauge.operators.grouping import join_null_safe
from veragauge.operators.ordering import with_position
from veragauge.scratch import cached
from veragauge.sources import external
from veragauge.sources.schemas import to_struct_type, conform_to_schema, create_empty_df

# Divisors that truncate a yyyyMMddHHmmss timestamp to its partition period.
GRAINS = {"month": 10**8, "day": 10**6, "hour": 10**4}
# Run ids outside this range are not timestamps. They share partition 0 to avoid one directory each.
_CLOCK_IDS = (1970_01_01_000000, 2099_12_31_235959)

# Compaction skips segments of at least this size.
SMALL_PIECE_BYTES = 32 * 1024 * 1024
# Upper bound on the average number of rows sorted per upsert task.
_ROWS_PER_TASK = 2**19

_PERIOD, _TASK = "_period", "_task"
_PIECE_OF_FILE = r"(data/[^/]+/[^/]+/[^/]+)/[^/]+$"

_log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class _Version:
    number: int
    schema: StructType | None
    partition_by: str | None
    grain: str
    pieces: Mapping[str, int] = dataclasses.field(default_factory=dict)

    def period(self, rows: DataFrame) -> Column:
        if self.partition_by is None:
            return F.lit(0)
        partition_col = F.col(self.partition_by)
        is_timestamp = dict(rows.dtypes)[self.partition_by].startswith("timestamp")
        numeric_ts = (
            clock_stamp(partition_col)
            if is_timestamp
            else F.when(partition_col.between(*_CLOCK_IDS), partition_col)
        )
        return F.coalesce(F.floor(numeric_ts / GRAINS[self.grain]), F.lit(0))


class StoredTable:
    """A versioned Parquet table stored at ``path``.

    Args:
        partition_by: Run id or timestamp column used to partition the table by period, so that a
            write scans only the affected partitions. Rows with the same key must have the same
            value in this column.
        grain: Partition granularity: ``month``, ``day`` or ``hour``.

    Both are fixed on the first write and ignored for an existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        grain: str = "month",
    ):
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
        self.path = path
        self._spark = spark
        self._files = HadoopFileSystem(spark, path)
        self._unwritten = _Version(0, None, partition_by, grain)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().schema is not None

    def read(
        self, around: DataFrame | None = None, key: str | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to the partitions present in ``around``.

        If ``key`` is also given, filter to the min/max range of that column in ``around``.
        """
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"No table at {self.path}")
        segments, range_filter = _prune_segments(version, around, key)
        return self._scan(version.schema, segments).filter(range_filter)

    def create(
        self, schema: StructType | str, rows: DataFrame | None = None
    ) -> StoredTable:
        """Create the table with ``schema`` and optional initial ``rows`` if it does not exist."""
        if not self.exists():
            if rows is None:
                self._publish(self._unwritten, to_struct_type(schema), {})
            else:
                self.replace(conform_to_schema(rows, schema))
        return self

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema, and return its new contents.

        There is no shuffle, so input for a partitioned table should be roughly sorted by time.
        """
        version = self._current()
        if version.partition_by not in rows.columns:
            version = dataclasses.replace(version, partition_by=None)
        return self._commit(version, rows, superseded=version.pieces)

    def append(self, rows: DataFrame, in_time_order: bool = False) -> DataFrame:
        """Append ``rows`` and return them as stored. Skip the shuffle if ``in_time_order``."""
        version = self._current()
        conformed_df = conform_to_schema(rows, version.schema or rows.schema)
        if version.partition_by and not in_time_order:
            # Rebalance to write small partitions as one file and split large ones across tasks.
            conformed_df = conformed_df.withColumn(
                _PERIOD, version.period(conformed_df)
            ).hint("rebalance", _PERIOD)
        return self._commit(version, conformed_df.drop(_PERIOD))

    def append_numbered(
        self, rows: DataFrame, id_column: str, order: Sequence[str]
    ) -> DataFrame:
        """Append ``rows`` with consecutive ids in ``order``, starting after the max stored id."""
        max_id = self.read().agg(F.max(id_column)).first()[0] if self.exists() else None
        numbered_df = with_position(rows, order, name=id_column)
        numbered_df = numbered_df.withColumn(
            id_column, F.col(id_column) + (max_id or 0)
        )
        return self.append(
            numbered_df, in_time_order=order[0] == self._current().partition_by
        )

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the ``rows`` whose key is not yet in the table, for idempotent appends."""
        version = self._current()
        segments, range_filter = _prune_segments(version, rows, keys[0])
        if not segments:
            return rows
        existing_df = self._scan(version.schema, segments).filter(range_filter)
        return join_null_safe(
            rows, existing_df.select(*keys).distinct(), keys, "left_anti"
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        newest_by: Sequence[str | Column] = (),
        keep: Column | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique on ``keys``.

        Only files containing changed rows are rewritten, so new keys are simply appended and a
        replay is a no-op. New files are sorted by key to enable data skipping for later batches.

        Args:
            newest_by: Optional ordering columns. An existing row is retained if it is greater
                than the incoming row in these columns.
            keep: Optional predicate. A key is deleted if its incoming row does not satisfy it.
        """
        version = self.create(rows.schema)._current()
        keep = F.lit(True) if keep is None else keep
        with cached(conform_to_schema(rows, version.schema)) as batch_df:
            segments, range_filter = _prune_segments(version, batch_df, keys[0])
            if not segments:
                self._commit(
                    version,
                    batch_df.filter(keep).repartitionByRange(*keys),
                    sorted_by=keys,
                )
                return
            existing_df = self._scan(version.schema, segments).filter(range_filter)
            with cached(
                _get_changed_rows(batch_df, existing_df, keys, newest_by, keep)
            ) as changes_df:
                self._apply(version, changes_df, keys, keep)

    def compact(self, above: int = 1, small_bytes: int = SMALL_PIECE_BYTES) -> None:
        """Compact the small segments in each partition that has more than ``above`` of them."""
        version = self._current()
        small_segments = [
            segment for segment, size in version.pieces.items() if size < small_bytes
        ]
        counts_by_period = Counter(map(_parse_period, small_segments))
        if to_compact := [
            segment
            for segment in small_segments
            if counts_by_period[_parse_period(segment)] > above
        ]:
            df = self._scan(version.schema, to_compact)
            num_files = (
                sum(version.pieces[segment] for segment in to_compact)
                // (4 * small_bytes)
                + 1
            )
            range_cols = [
                version.partition_by or df.columns[0],
                F.xxhash64(*df.columns),
            ]
            self._commit(
                version,
                df.repartitionByRange(num_files, *range_cols),
                superseded=to_compact,
            )

    def show_in_catalog(self, database: str, name: str) -> None:
        """Register the table in the catalog as ``database.name`` and sync it on every commit."""
        entry_file = f"{uuid.uuid5(uuid.NAMESPACE_URL, f'{database}/{name}').hex}.json"
        if not self._files.exists(f"{self.path}/catalog/{entry_file}"):
            self._files.publish_text(
                f"{self.path}/catalog", entry_file, json.dumps([database, name])
            )
        self._show(database, name)

    def unused_paths(self) -> list[str]:
        """List paths used only by older versions or aborted jobs, for a retention job to delete.

        Do not call this during a write, as uncommitted segments would be reported as unused.
        """
        old_manifests = sorted(self._files.names(f"{self.path}/versions/*.json"))[:-1]
        unused = sorted(
            self._written_pieces("*").keys() - self._current().pieces.keys()
        )
        unused += [f"versions/{name}" for name in old_manifests]
        return [f"{self.path}/{name}" for name in unused]

    def _apply(
        self, base: _Version, changes: DataFrame, keys: Sequence[str], keep: Column
    ) -> None:
        """Merge ``changes`` into the table, rewriting each affected ``_file`` (copy-on-write)."""
        files = [file for (file,) in changes.select("_file").distinct().collect()]
        if not files:
            self._update_catalog()
            return
        stale_segments = [_parse_segment(file) for file in files if file]
        existing_df = self._scan(base.schema, stale_segments).withColumn(
            "_new", F.lit(False)
        )
        combined_df = existing_df.unionByName(
            changes.drop("_file").withColumn("_new", F.lit(True))
        )
        is_changed = F.max("_new").over(Window.partitionBy(*keys))
        combined_df = _repartition_by_key_range(combined_df, keys).withColumn(
            "_changed", is_changed
        )
        merged_df = combined_df.filter(
            F.when(F.col("_new"), keep).otherwise(~F.col("_changed"))
        )
        self._commit(
            base,
            merged_df.drop("_new", "_changed"),
            superseded=stale_segments,
            sorted_by=keys,
        )

    def _scan(self, schema: StructType | str, pieces: Collection[str]) -> DataFrame:
        if not pieces:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            *(f"{self.path}/{segment}" for segment in pieces)
        )

    def _commit(
        self,
        base: _Version,
        rows: DataFrame,
        superseded: Collection[str] = (),
        sorted_by: Sequence[str] = (),
    ) -> DataFrame:
        commit_id = uuid.uuid4().hex
        output_df = rows.withColumns(
            {_PERIOD: base.period(rows), _TASK: F.spark_partition_id()}
        )
        output_df = output_df.sortWithinPartitions(_PERIOD, _TASK, *sorted_by)
        output_df.write.partitionBy(_PERIOD, _TASK).parquet(
            f"{self.path}/data/{commit_id}"
        )
        new_segments = self._written_pieces(commit_id)
        retained_segments = {
            segment: base.pieces[segment] for segment in base.pieces.keys() - superseded
        }
        self._publish(base, rows.schema, retained_segments | new_segments)
        return self._scan(rows.schema, new_segments)

    def _written_pieces(self, commit_id: str) -> Counter:
        """Return the size in bytes of each segment written by a commit."""
        segment_sizes = Counter()
        file_glob = f"{self.path}/data/{commit_id}/{_PERIOD}=*/{_TASK}=*/*.parquet"
        for file, size in self._files.sizes(file_glob).items():
            segment_sizes[_parse_segment(file)] += size
        return segment_sizes

    def _publish(
        self, base: _Version, schema: StructType, pieces: Mapping[str, int]
    ) -> None:
        manifest = {
            "schema": schema.jsonValue(),
            "partition_by": base.partition_by,
            "grain": base.grain,
            "pieces": dict(sorted(pieces.items())),
        }
        manifest_name = f"{base.number + 1:012d}.json"
        self._files.publish_text(
            f"{self.path}/versions", manifest_name, json.dumps(manifest)
        )
        _log.info("%s is now at version %d", self.path, base.number + 1)
        self._update_catalog()

    def _update_catalog(self) -> None:
        for entry_file in self._files.names(f"{self.path}/catalog/*.json"):
            database, name = json.loads(
                self._files.read_text(f"{self.path}/catalog/{entry_file}")
            )
            if external.is_table_registered(self._spark, database, name, self.path):
                self._show(database, name)

    def _show(self, database: str, name: str) -> None:
        version = self._current()
        external.register_external_table(
            self._spark, database, name, self.path, version.schema, version.pieces
        )
        # Other sessions cache size statistics, so omit them for partitioned tables, which keep growing.
        if version.partition_by is None:
            external.update_size_statistics(self._spark, database, name)

    def _current(self) -> _Version:
        manifest_name = self._files.last_name(f"{self.path}/versions/*.json")
        if manifest_name is None:
            return self._unwritten
        manifest = json.loads(
            self._files.read_text(f"{self.path}/versions/{manifest_name}")
        )
        manifest["schema"] = StructType.fromJson(manifest["schema"])
        return _Version(int(manifest_name.removesuffix(".json")), **manifest)


def _prune_segments(
    version: _Version, rows: DataFrame | None, key: str | None
) -> tuple[list[str], Column]:
    """Return the segments in the partitions of ``rows`` and a filter on their ``key`` range."""
    if rows is None or not version.pieces:
        return list(version.pieces), F.lit(True)
    has_partition_col = version.partition_by in rows.columns
    period = version.period(rows) if has_partition_col else F.lit(0)
    key_col = F.col(key) if key else F.lit(0)
    # Collect the bounds as strings to avoid time zone conversion on the round trip to the driver.
    bound_exprs = (agg_fn(key_col).cast("string") for agg_fn in (F.min, F.max))
    periods, *bounds = rows.agg(F.collect_set(period), *bound_exprs).first()
    low, high = (
        F.lit(bound).cast(rows.select(key_col).dtypes[0][1]) for bound in bounds
    )
    segments = [
        segment
        for segment in version.pieces
        if not has_partition_col or _parse_period(segment) in periods
    ]
    return segments, key_col.between(low, high) | key_col.isNull()


def _get_changed_rows(
    batch_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str | Column],
    keep: Column,
) -> DataFrame:
    """Return the batch rows that change the table, with the ``_file`` of the row each replaces."""
    value_cols = [column for column in batch_df.columns if column not in keys]
    row = F.struct(*value_cols or [F.lit(0)])
    recency = F.struct(*newest_by or [F.lit(0)])
    file_path = F.col("_metadata.file_path").alias("_file")
    existing_row = F.struct(
        row.alias("_row"), recency.alias("_recency"), file_path
    ).alias("_rival")
    combined_df = batch_df.unionByName(
        existing_df.select(*keys, existing_row), allowMissingColumns=True
    )
    matches = F.collect_list("_rival").over(Window.partitionBy(*keys))
    incoming_df = (
        _repartition_by_key_range(combined_df, keys)
        .withColumn("_rivals", matches)
        .filter("_rival IS NULL")
    )
    comparison_df = incoming_df.select(*batch_df.columns, F.inline_outer("_rivals"))
    is_matched = F.col("_file").isNotNull()
    is_changed = F.when(keep, ~row.eqNullSafe(F.col("_row"))).otherwise(is_matched)
    is_latest = ~is_matched | (recency >= F.col("_recency"))
    return comparison_df.filter(is_changed & is_latest).drop("_row", "_recency")


def _repartition_by_key_range(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys``, keeping adjacent keys together, unlike a join's hash shuffle.

    Adjacent rows are similar and compress so well that shuffle size is a poor estimate of sort
    memory. For large inputs, the partition count is therefore derived from the row count.
    """
    num_tasks = rows.count() // _ROWS_PER_TASK
    if num_tasks < rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartitionByRange(*keys)
    return rows.repartitionByRange(num_tasks + 1, *keys)


def _parse_segment(file: str) -> str:
    return re.search(_PIECE_OF_FILE, file)[1]


def _parse_period(piece: str) -> int:
    return int(re.search(rf"{_PERIOD}=(-?\d+)", piece)[1])
