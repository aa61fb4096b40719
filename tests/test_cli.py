from pathlib import Path

import pytest

from adtally.cli import JOBS, main
from adtally.plans.products.sql import PRODUCT_REPORT
from adtally.sources.schemas import SALES
from tests.support import assert_matches_sql, collect_rows, write_table


def test_help_and_readme_list_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_job_publishes_and_prints_result(spark, tiny, warehouse, capsys):
    assert (
        main(["top_ads_by_margin", "--source", tiny, "--output", warehouse.root]) == 0
    )
    assert "rentable_10p" in capsys.readouterr().out
    assert warehouse.read("mart.snap_ads_top5").count() == 5


def test_exports_result_to_parquet(spark, tiny, output):
    assert main(["product_report", "--source", tiny, "--to-parquet", output]) == 0
    assert_matches_sql(spark.read.parquet(output), tiny, PRODUCT_REPORT)


def test_streaming_job_processes_available_files(spark, tmp_path, warehouse):
    inbox = write_table(tmp_path / "inbox", SALES, "qty", (2,), (3,))
    assert (
        main(["stream_daily_sales", "--inbox", inbox, "--output", warehouse.root]) == 0
    )
    assert collect_rows(warehouse.read("mart.daily_sales"), "sales_volume") == [(5,)]


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["ad_kpis", "--source", str(tmp_path)]) == 1
    assert "cannot read table ad_simulation" in capsys.readouterr().err
