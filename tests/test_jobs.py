"""Tests for the loading, reporting, auditing and database import/export jobs."""

import csv
import shutil
import uuid
from decimal import Decimal

import pytest

from tests import brute_force as plain
from tests.awkward_tables import RATINGS, TEXTS
from tests.support import assert_matches_sql, assert_rows, make_df, collect_tuples
from veragauge.jobs import loading, reporting
from veragauge.operators import cleaning, critics, kpi_definitions, truth
from veragauge.plans import kpis_sql
from veragauge.plans.governance import recent_audit
from veragauge.sources.csv_files import read_csv, read_price_sheet
from veragauge.sources.inputs import read_prices, read_table


def write_csv(path, rows, line_end="\n") -> str:
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


@pytest.fixture
def sheet(tmp_path):
    rows = [
        ["Mon-Yr", "north", "n.e. coast", "south", "unmapped"],
        ["Jan-23", "450000.005", "200000", "300000", "999999"],
        ["23-Feb", "$412,500", "99999", "", "999999"],
        ["2023-03-01", "500000", "", "", ""],
        ["Mar-2023", "510000", "NaN", "5000000", ""],
        ['Note, see "method"', "600000", "", "", ""],
    ]
    return write_csv(tmp_path / "sheet.csv", rows)


def test_load_ground_truth_writes_prices_and_report(
    spark, warehouse, awkward_dir, sheet
):
    area_map_df = read_table(spark, awkward_dir, "area_map")
    loading.load_ground_truth(warehouse, sheet, area_map_df, "Mon-Yr", source="first")
    loaded_df = loading.load_ground_truth(
        warehouse, sheet, area_map_df, "Mon-Yr", source="second"
    )

    assert_rows(
        loaded_df.filter("loaded_at IS NOT NULL").drop("loaded_at"),
        [
            ("Port Halvane", "2023-01", Decimal("450000.01"), "second"),
            ("Port Halvane", "2023-03", Decimal("510000.00"), "second"),
            ("Flat", "2023-01", Decimal("200000.00"), "second"),
            ("Flat", "2023-03", Decimal("5000000.00"), "second"),
        ],
    )
    superseded_df = warehouse.table("actual_prices_superseded").read()
    assert_rows(
        superseded_df.select("line_no", "sheet_column"), [(1, "south"), (3, "north")]
    )
    report_rows = collect_tuples(warehouse.table("actual_prices_load_report").read())
    report = {row[0]: row[2:] for row in report_rows}
    assert report["north"] == (False, 5, 0, 1, 1, 0, 3)
    assert {name for name, _, skipped, *_ in report_rows if skipped} == {
        "NORTH",
        "mon_yr",
        "gone",
    }


def test_select_series_extracts_one_price_column(spark, sheet):
    cells_df = read_price_sheet(spark, sheet, "Mon-Yr")
    assert_rows(
        truth.select_series(cells_df, "n.e. coast", "Coast"),
        [
            (1, "Coast", "2023-01", 2023, 1, 200_000.0),
            (2, "Coast", "2023-02", 2023, 2, 99_999.0),
            (3, "Coast", "2023-03", 2023, 3, None),
            (4, "Coast", "2023-03", 2023, 3, None),
        ],
    )
    with pytest.raises(ValueError, match="no price column"):
        truth.select_series(cells_df, "NORTH", "North")


def test_read_csv_supports_explicit_and_inferred_schemas(spark, sheet):
    assert dict(read_csv(spark, sheet, infer_types=True).dtypes)["south"] == "int"
    assert read_csv(spark, sheet, "south double").dtypes == [("south", "double")]


@pytest.mark.parametrize("line_ends", [["\n"], ["\r\n"], ["\r\n", "\n", "\r"]])
def test_csv_load_preserves_critic_review_text(warehouse, tmp_path, line_ends):
    texts = [*TEXTS, "a\r\nb", "a\nb", "a\rb", "ends\r", "\r\n", " plain "]
    movies_path = write_csv(
        tmp_path / "m.csv", [["title", "url"], ['A, "B"', "m/1"]], line_ends[0]
    )
    rows = [
        ["url", "review_score", "words"],
        *(["m/1", "8/10", text] for text in texts),
    ]
    (reviews_dir := tmp_path / "critic reviews").mkdir()
    for index, line_end in enumerate(line_ends):
        write_csv(reviews_dir / f"{index}.csv", rows, line_end)

    column_mapping = {"title": "movie_title", "url": "link", "words": "review_text"}
    numbered_texts = enumerate(texts * len(line_ends), 1)
    expected = [
        (ordinal, "m/1", 'A, "B"', "8/5", 8.0, text or None)
        for ordinal, text in numbered_texts
    ]
    assert_rows(
        loading.load_critic_benchmark(
            warehouse, movies_path, str(reviews_dir), column_mapping
        ),
        expected,
    )


@pytest.mark.parametrize("rescale", [False, True])
def test_repair_critic_scores_is_idempotent(spark, rescale):
    scores_df = make_df(spark, "id int, review_score string", enumerate(RATINGS))
    repaired_df = critics.repair_critic_scores(scores_df, rescale)
    assert_rows(
        critics.repair_critic_scores(repaired_df, rescale), collect_tuples(repaired_df)
    )
    assert repaired_df.filter(
        repaired_df.id == RATINGS.index("8/10")
    ).first().val_rating == (4 if rescale else 8)


def test_movie_lookup_by_title(spark):
    rows = [("m/remake", "Tide", 9), ("m/first", "Tide", 2), ("m/other", "tide", 1)]
    movies_df = make_df(spark, "link string, movie_title string, ordinal bigint", rows)
    reviews_df = critics.critic_reviews_for(movies_df, movies_df.select("link"), "Tide")
    assert collect_tuples(reviews_df) == [("m/first", "Tide")]
    assert cleaning.filter_by_title(movies_df, " TIDE\n").count() == 3


def test_kpi_report_overwrites_reports_and_logs_once_per_call(
    warehouse, awkward_dir, sheet, tmp_path
):
    for _ in range(2):
        reporting.kpi_report(warehouse, awkward_dir, sheet, "Mon-Yr")

    shutil.copy(f"{awkward_dir}/generated_prices.parquet", tmp_path)
    warehouse.table("actual_prices").read().write.parquet(
        str(tmp_path / "actual_prices.parquet")
    )
    for name in [*kpi_definitions.all_kpis("prices", "truth"), "block_bias"]:
        query = getattr(kpis_sql, name.upper())
        assert_matches_sql(warehouse.table(name).read(), str(tmp_path), query)
    series_count = warehouse.table("kpi_run_quality").read().count()
    assert warehouse.audit_log().read().count() == 2 * series_count


def test_kpi_report_validates_inputs_before_writing(warehouse, tmp_path, sheet):
    with pytest.raises(FileNotFoundError, match="generated_prices"):
        reporting.kpi_report(warehouse, str(tmp_path), sheet)
    assert not warehouse.table("actual_prices").exists()


def test_rating_analysis_writes_out_of_scale_and_outlier_tables(spark, warehouse):
    # The quartiles are 4 and 5, so the IQR outlier bounds are 2.5 and 6.5.
    raw_ratings = ["2", "4", "4", "4", "4/5", "5", "5", "6", "8/10", "none"]
    rows = [
        {"review_id": i, "model": "m", "rating_raw": text}
        for i, text in enumerate(raw_ratings)
    ]
    reporting.rating_analysis(warehouse, make_df(spark, "reviews", rows))
    for name, expected_ids in (
        ("out_of_scale_ratings", [7, 8]),
        ("outlier_ratings", [0, 8]),
    ):
        assert_rows(warehouse.table(name).read().select("review_id"), zip(expected_ids))


def test_every_price_is_trusted_or_quarantined(spark, warehouse, awkward_dir):
    generated_df, actual_df = read_prices(spark, awkward_dir)
    reporting.quarantine_unreliable_runs(
        warehouse, generated_df, actual_df, error_limit=0
    )
    unreliable_df = reporting.quarantine_unreliable_runs(
        warehouse, generated_df, actual_df
    )
    unreliable_run_ids = {row.run_id for row in unreliable_df.collect()}
    rows_by_quarantine_flag = plain.group_by(
        collect_tuples(generated_df), lambda row: row[0] in unreliable_run_ids
    )
    assert_rows(
        warehouse.table("quarantined_prices").read(), rows_by_quarantine_flag[True]
    )
    assert_rows(
        warehouse.table("trusted_prices").read(), rows_by_quarantine_flag[False]
    )
