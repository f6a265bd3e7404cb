"""Test warehouse tables, input directories and scratch storage."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import SimulatedJobKill, assert_rows, make_df, stop_at_commit
from veragauge.files import HadoopFileSystem
from veragauge.scratch import materialize, scratch_folder, scratch_scope
from veragauge.sources import catalog, inputs, tables

SCHEMA = "run_id bigint, name string, value int"
JANUARY, FEBRUARY = 20240115000000, 20240215000000
KEY = ["run_id", "name"]


@pytest.fixture
def table(spark, warehouse):
    initial_df = make_df(
        spark, SCHEMA, [(JANUARY, "a", 1), (JANUARY, None, 2), (FEBRUARY, "a", 3)]
    )
    return warehouse.table("t", partition_by="run_id").create(SCHEMA, initial_df)


def test_create_is_noop_if_table_exists(table):
    assert table.create("other string").read().count() == 3


def test_read_raises_for_missing_table(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


def test_upsert_rewrites_only_affected_partition(spark, table):
    snapshot_df = table.read()
    table.upsert(
        make_df(spark, SCHEMA, [(JANUARY, None, None), (JANUARY, "b", 4)]), KEY
    )

    expected = [
        (JANUARY, "a", 1),
        (JANUARY, None, None),
        (JANUARY, "b", 4),
        (FEBRUARY, "a", 3),
    ]
    assert_rows(table.read(), expected)
    (unchanged_file,) = set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    assert "202402" in unchanged_file
    assert snapshot_df.count() == 3
    unused_parent_dirs = [Path(path).parent.name for path in table.unused_paths()]
    assert set(unused_parent_dirs) == {"_period=202401", "versions"}


@pytest.fixture
def month_of_many_files(spark, warehouse):
    df = spark.range(JANUARY, JANUARY + 1200, numPartitions=12).toDF("run_id")
    df = df.withColumns(
        {"name": F.md5(F.col("run_id").cast("string")), "value": F.lit(1)}
    )
    return warehouse.table("many", partition_by="run_id").create(SCHEMA, df)


def test_upsert_rewrites_only_files_with_changed_rows(spark, month_of_many_files):
    table = month_of_many_files
    original_files = set(table.read().inputFiles())
    row_df = table.read().filter(f"run_id = {JANUARY + 450}")
    table.upsert(row_df, KEY)
    table.upsert(row_df.withColumn("value", F.lit(0)), KEY, newest_by=["value"])
    assert len(original_files) == 12 and table.unused_paths() == []

    table.upsert(row_df.withColumn("value", F.lit(2)), KEY)
    assert len(original_files - set(table.read().inputFiles())) == 1
    assert_rows(table.read().groupBy("value").count(), [(1, 1199), (2, 1)])


def test_upsert_writes_bounded_key_ranges_without_join_or_hash_shuffle(
    spark, month_of_many_files, monkeypatch
):
    table = month_of_many_files
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(tables, "_ROWS_PER_TASK", 200)
    table.upsert(
        table.read().filter("run_id % 100 = 0").withColumn("value", F.lit(2)), KEY
    )

    (plan,) = plans
    assert "Join" not in plan and "hashpartitioning" not in plan
    assert len(table.read().inputFiles()) == 7
    assert_rows(table.read().groupBy("value").count(), [(1, 1188), (2, 12)])


def test_published_views_broadcast_small_ground_truth_table(
    spark, warehouse, awkward_dir
):
    generated, actual = inputs.read_prices(spark, awkward_dir)
    catalog.publish_schema(warehouse, "small_truth", {"generated_prices": generated})
    warehouse.truth().replace(actual)

    ground_truth = spark.table("small_truth.actual_prices")
    assert ground_truth._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > 0
    leaderboard = catalog.ask(
        spark, "small_truth", "SELECT * FROM vw_kpi_model_leaderboard"
    )
    assert (
        "BroadcastHashJoin" in leaderboard._jdf.queryExecution().sparkPlan().toString()
    )


def test_lookup_pushes_down_key_range_filter(spark, month_of_many_files):
    batch = make_df(spark, SCHEMA, [(JANUARY + 3, "x", 0), (JANUARY + 5, "y", 0)])
    assert month_of_many_files.read(around=batch, key="run_id").count() == 3
    plan = (
        month_of_many_files.unseen(batch, KEY)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert f"GreaterThanOrEqual(run_id,{JANUARY + 3})" in plan


def test_compaction_skips_large_files(spark, month_of_many_files):
    table = month_of_many_files
    large_files = set(table.read().inputFiles())
    for name in "xyz":
        table.append(make_df(spark, SCHEMA, [(JANUARY, name, 0)]))
    table.compact(small_bytes=2500)
    assert large_files < set(table.read().inputFiles())
    assert (len(table.read().inputFiles()), table.read().count()) == (13, 1203)


def test_append_fills_missing_columns_with_defaults(spark, warehouse):
    price_df = spark.sql(
        "SELECT 'a' AS area, '2023-01' AS month, 1 AS actual_price_usd"
    )
    stored_row = warehouse.truth().append(price_df).first()
    assert stored_row.data_source == "median price sheet" and stored_row.loaded_at


def test_insert_only_upsert_rewrites_no_files(spark, table):
    table.upsert(make_df(spark, SCHEMA, [(JANUARY, "b", 4)]), KEY)
    assert table.read().count() == 4
    assert not any("/data/" in path for path in table.unused_paths())


def test_upsert_with_newest_by_ignores_stale_updates(spark, table):
    batch = make_df(spark, SCHEMA, [(JANUARY, "a", 9), (FEBRUARY, "a", 2)])
    table.upsert(batch, KEY, newest_by=["value"])
    assert_rows(
        table.read(), [(JANUARY, "a", 9), (JANUARY, None, 2), (FEBRUARY, "a", 3)]
    )


def test_upsert_can_delete_all_rows_in_partition(spark, table):
    table.upsert(
        make_df(spark, SCHEMA, [(FEBRUARY, "a", 0)]), KEY, keep=F.col("value") > 0
    )
    assert_rows(table.read().select("run_id"), [(JANUARY,), (JANUARY,)])


def test_failed_commit_leaves_table_unchanged(spark, table):
    with stop_at_commit("t"), pytest.raises(SimulatedJobKill):
        table.replace(make_df(spark, "x int", [(1,)]))
    assert_rows(table.read().select("value"), [(1,), (2,), (3,)])


def test_append_numbered_continues_from_max_id(spark, table, warehouse):
    df = make_df(spark, "run_id bigint, name string", [(JANUARY, "z"), (FEBRUARY, "y")])
    appended_df = table.append_numbered(df, "value", ["name"])
    assert_rows(appended_df, [(FEBRUARY, "y", 4), (JANUARY, "z", 5)])
    new_table_df = warehouse.table("new").append_numbered(df, "id", ["name"])
    assert_rows(new_table_df.select("id"), [(1,), (2,)])


def test_compaction_preserves_rows(spark, table):
    table.append(make_df(spark, SCHEMA, [(JANUARY, "b", 4)]))
    table.compact()
    assert len(table.read().inputFiles()) == 2
    assert_rows(table.read().select("value"), [(1,), (2,), (3,), (4,)])


def test_publishing_existing_version_raises(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    fs.publish_text(str(tmp_path), "1.json", "first")
    with pytest.raises(FileExistsError):
        fs.publish_text(str(tmp_path), "1.json", "second")
    assert (tmp_path / "1.json").read_text() == "first"


def test_warehouse_is_readable_as_input_directory(spark, warehouse, table):
    assert (
        inputs.read_table_for_parsing(spark, warehouse.root, "t").count()
        == table.read().count()
    )
    with pytest.raises(FileNotFoundError, match=r"movies\.parquet, .*sheet\.csv"):
        csv_path = f"{warehouse.root}/sheet.csv"
        inputs.require_inputs(spark, warehouse.root, ["t", "movies"], [csv_path])


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = materialize(outer_df).inputFiles()[0]
    assert (
        not HadoopFileSystem(spark, inner_path).exists(inner_path)
        and outer_df.count() == 3
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "step")
