"""End-to-end CLI tests on small tables."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, read_records, collect_tuples
from veragauge.cli import main
from veragauge.operators.kpis import run_quality
from veragauge.plans.index import PLANS


def test_reports_read_job_output(spark, warehouse, awkward_dir, tmp_path):
    output_args = ["--output", warehouse.root]
    main(["price-run-cycle", "--input", awkward_dir, *output_args, "--grain", "day"])
    main(["ingest-price-payloads", "--input", awkward_dir, *output_args])
    main(
        ["report", "--name", "kpi_run_quality", "--input", warehouse.root, *output_args]
    )
    main(
        [
            "export",
            "--table",
            "kpi_run_quality",
            "--to",
            str(tmp_path / "plain"),
            *output_args,
        ]
    )

    prices_df = warehouse.prices().read()
    assert prices_df.count() > len(read_records(awkward_dir, "generated_prices"))
    assert any("_period=20240310/" in path for path in prices_df.inputFiles())
    assert_rows(
        pq.read_table(tmp_path / "plain"), collect_tuples(run_quality(prices_df))
    )


def test_new_review_table_is_seeded_from_input(warehouse, awkward_dir):
    main(
        ["ingest-review-responses", "--input", awkward_dir, "--output", warehouse.root]
    )
    assert warehouse.reviews().read().count() > len(
        read_records(awkward_dir, "reviews")
    )


def test_reports_accept_parameters(warehouse, awkward_dir):
    report_args = [
        "report",
        "--input",
        awkward_dir,
        "--output",
        warehouse.root,
        "--name",
    ]
    main(
        [
            *report_args,
            "sheet_area_series",
            "--param",
            "sheet_column=n.e. coast",
            "area=2",
        ]
    )
    main([*report_args, "quarterly_pivot", "--param", 'models={"mine": "Quillon2:7B"}'])
    assert warehouse.table("sheet_area_series").read().first().area == "2"
    assert (
        warehouse.table("quarterly_pivot").read().filter("mine IS NOT NULL").count() > 0
    )
    with pytest.raises(SystemExit, match="block_size"):
        main([*report_args, "block_bias", "--param", "size=5"])


def test_sql_command_queries_job_output(warehouse, awkward_dir, capsys):
    main(["ingest-price-payloads", "--input", awkward_dir, "--output", warehouse.root])
    query = "SELECT sum(total_records) || :unit FROM vw_kpi_run_quality"
    main(
        ["sql", "--query", query, "--param", "unit= prices", "--output", warehouse.root]
    )
    assert f"|{warehouse.prices().read().count()} prices" in capsys.readouterr().out


def test_review_cycle_applies_column_mapping(warehouse, awkward_dir, tmp_path):
    required_columns = {
        "movies": "link movie_title ordinal",
        "critic_reviews": "link review_score",
    }
    for name, columns in required_columns.items():
        table = pq.read_table(f"{awkward_dir}/{name}.parquet", columns=columns.split())
        pq.write_table(
            table.rename_columns({"link": "url"}), tmp_path / f"{name}.parquet"
        )
    shutil.copy(f"{awkward_dir}/review_responses.parquet", tmp_path)
    path_args = ["--input", str(tmp_path), "--output", warehouse.root]
    main(["review-run-cycle", *path_args, "--rename", "url=link"])
    assert (
        warehouse.table("review_scorecard").read().filter("new_reviews > 0").count() > 0
    )


def test_error_lists_missing_path_arguments(capsys):
    with pytest.raises(SystemExit):
        main(["kpi-report"])
    assert "--input, --sheet, --output" in capsys.readouterr().err


def test_every_report_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "reports.md").read_text()
    assert [name for name in PLANS if f"| `{name}` |" not in docs] == []
