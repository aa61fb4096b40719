import inspect
import os
import uuid
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from adtally.plans.loading.feed import FEED_LOG, FEED_QUARANTINE
from adtally.sources.schemas import (
    AD_FACTS,
    ADSET_FACTS,
    ADSET_FEED,
    CAMPAIGNS,
    PRODUCT_BATCHES,
    PRODUCTS,
    SALES,
)
from adtally.sources.tables import scan_table
from adtally.streaming import jobs
from adtally.streaming.advertising import ADSET_TOTALS, BUDGET_ALERTS, LIVE_PLAN
from adtally.streaming.loads import LIVE_PRODUCTS, PRODUCT_QUARANTINE
from adtally.streaming.sales import DAILY_SALES, LIVE_PRODUCT_REPORT
from tests.support import (
    assert_rows,
    parse_utc_timestamp,
    parquet_writes,
    stopped_after_release,
    stopped_before_release,
    write_table,
)


@pytest.fixture
def stream(spark, tmp_path, warehouse):
    """Return a factory for streaming job runners.

    Each runner writes rows to the job's input directory, resumes the job from its checkpoint,
    and stops once all available data is processed.
    """
    source = write_table(tmp_path / "source", CAMPAIGNS, "campaign_id budget", (1, 100))
    write_table(
        source,
        PRODUCTS,
        "product_id sku product_name sale_price",
        (1, "A", "Collar", 10),
    )

    def make_batch_runner(job, spec, columns):
        static_source_args = (
            [source] if "source" in inspect.signature(job).parameters else []
        )

        def run_batch(*rows):
            write_table(tmp_path / "inbox" / uuid.uuid4().hex, spec, columns, *rows)
            writer = job(
                spark, str(tmp_path / "inbox"), warehouse.root, *static_source_args
            )
            writer.trigger(availableNow=True).start().awaitTermination()

        return run_batch

    return make_batch_runner


@pytest.mark.parametrize("stop", [stopped_before_release, stopped_after_release])
def test_restart_after_mid_batch_failure_counts_rows_exactly_once(
    spark, tmp_path, stream, warehouse, stop
):
    run_batch = stream(
        jobs.stream_adset_kpis, ADSET_FACTS, "adset_name run_ts budget clicks"
    )
    run_batch(("a", "run 2", 1, 1.9), ("A", "run 1", 5, 0))
    with stop(), pytest.raises(StreamingQueryException):
        run_batch(("a", "run 1", 10, 1.9))
    restart_writer = jobs.stream_adset_kpis(
        spark, str(tmp_path / "inbox"), warehouse.root
    )
    restart_writer.trigger(availableNow=True).start().awaitTermination()
    assert_rows(
        spark.table(ADSET_TOTALS.name), "adset_name total_budget", [("a", 11), ("A", 5)]
    )
    run_batch(("a", "run 1", 100, -0.9))
    expected = [("a", 3, 111, 2, "run 2"), ("A", 1, 5, 0, "run 1")]
    assert_rows(
        ADSET_TOTALS.read(warehouse),
        "adset_name fact_count total_budget total_clicks last_run_ts",
        expected,
    )


@pytest.mark.parametrize(
    ("job", "spec", "columns", "ledger"),
    [
        (jobs.stream_adset_kpis, ADSET_FACTS, "budget campaign_id", ADSET_TOTALS),
        (jobs.stream_product_report, SALES, "qty product_id", LIVE_PRODUCT_REPORT),
        (jobs.stream_product_upserts, PRODUCT_BATCHES, "batch_id sku", LIVE_PRODUCTS),
    ],
    ids=["ad sets", "report", "catalogue"],
)
def test_small_batch_writes_only_affected_keys(
    spark, stream, warehouse, job, spec, columns, ledger
):
    run_batch = stream(job, spec, columns)
    keys = [f"S{n}" if "sku" in columns else n * 100_003 for n in range(300)]
    run_batch(*[(1, key) for key in keys])
    files_before = set(ledger.read(warehouse).inputFiles())
    row_count = ledger.read(warehouse).count()
    run_batch(*[(2, key) for key in keys[::100]])
    files_after = set(ledger.read(warehouse).inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 3
    )
    assert spark.table(warehouse.catalog_name(ledger.name)).count() == row_count


def test_alerts_do_not_scan_spend_from_other_runs(stream, warehouse):
    run_batch = stream(jobs.stream_budget_alerts, ADSET_FACTS, "run_ts budget")
    run_batch(("run 1", 60))
    other_run_files = set(warehouse.read("campaign_spend").inputFiles())
    run_batch(("run 2", 60))
    with parquet_writes() as writes:
        run_batch(("run 2", 60))
    assert writes and not any(
        other_run_files & set(df.inputFiles()) for _, df in writes
    )
    assert_rows(warehouse.read(BUDGET_ALERTS), "run_ts spend_then", [("run 2", 120)])


def test_feed_appends_to_existing_source_facts(spark, tmp_path, stream, warehouse):
    write_table(tmp_path / "source", ADSET_FACTS, "run_ts", ("earlier",))
    stream(jobs.stream_feed_load, ADSET_FEED, "run_ts measures")(("streamed", "{}"))
    assert_rows(
        scan_table(spark, warehouse.root, ADSET_FACTS),
        "run_ts",
        [("earlier",), ("streamed",)],
    )


def test_late_facts_update_and_retract_alerts(stream, warehouse):
    run_batch = stream(
        jobs.stream_budget_alerts, ADSET_FACTS, "campaign_id budget created_at"
    )

    def assert_alerts(*expected):
        assert_rows(
            warehouse.read(BUDGET_ALERTS),
            "exceeded_at spend_then",
            [(parse_utc_timestamp(ts), spend) for ts, spend in expected],
        )

    run_batch(
        (1, 100, "2025-01-03"),
        (1, 50, "2025-01-04"),
        (1, -50, "2025-01-04"),
        (9, 999, "2025-01-03"),
    )
    assert_alerts()
    run_batch((1, 1, "2025-01-05"), (1, -90, "2025-01-06"))
    assert_alerts(("2025-01-05", 101))
    run_batch((1, 5, "2025-01-02"))
    assert_alerts(("2025-01-03", 105))
    run_batch((1, -6, "2025-01-01"))
    assert_alerts()


def test_plan_updates_within_run_and_switches_to_newer_run(stream, warehouse):
    run_batch = stream(
        jobs.stream_latest_run_plan, AD_FACTS, "run_ts ad_id budget conversions aov"
    )

    def assert_plan(*expected):
        assert_rows(warehouse.read(LIVE_PLAN), "run_ts ad_id new_budget", expected)

    run_batch((None, 1, 10, 1, 5))
    assert_plan()
    run_batch(("run 2", 1, 10, 1, 5))
    assert_plan(("run 2", 1, 10))
    run_batch(("run 2", 2, 20, 1, 9), ("run 1", 3, 40, 1, 99))
    assert_plan(("run 2", 2, 30))
    run_batch(("run 3", 4, 7, 1, 1), ("run 2", 5, 80, 1, 99))
    run_batch(("run 2", 6, 80, 1, 99))
    assert_plan(("run 3", 4, 7))


def test_product_report_aggregates_across_batches(stream, warehouse):
    run_batch = stream(
        jobs.stream_product_report, SALES, "sale_id product_id qty unit_price"
    )
    run_batch()
    run_batch((1, 1, 2, 10), (1, 7, None, 3), (1, None, 1, 1))
    run_batch((1, 1, 2, 10), (None, 1, -1, 10))
    assert_rows(
        LIVE_PRODUCT_REPORT.read(warehouse),
        None,
        [(1, "Collar", 30, 2, 3, 100), (7, None, 0, 1, 0, 0)],
    )


def test_late_sale_updates_daily_total_without_rewriting_other_weeks(stream, warehouse):
    run_batch = stream(jobs.stream_daily_sales, SALES, "qty sold_at")
    run_batch(
        (1, "2020-01-06T23:59:59"), (2, "2020-01-07"), (4, "2025-06-01"), (8, None)
    )
    files_before = set(warehouse.read(DAILY_SALES).inputFiles())
    run_batch((16, "2020-01-06"))
    expected = [(date(2020, 1, 6), 17), (date(2020, 1, 7), 2), (date(2025, 6, 1), 4)]
    assert_rows(warehouse.read(DAILY_SALES), "sale_date sales_volume", expected)
    assert len(files_before & set(warehouse.read(DAILY_SALES).inputFiles())) == 1


def test_ingests_file_with_old_modification_time(stream, warehouse, tmp_path):
    run_batch = stream(jobs.stream_daily_sales, SALES, "qty")
    run_batch((1,))
    restored_dir = write_table(tmp_path / "inbox" / "restored", SALES, "qty", (2,))
    os.utime(f"{restored_dir}/product_sales.parquet", (1e9, 1e9))
    run_batch()
    assert_rows(warehouse.read(DAILY_SALES), "sales_volume", [(3,)])


def test_deduplicates_feed_records_regardless_of_lateness(stream, warehouse):
    run_batch = stream(jobs.stream_feed_load, ADSET_FEED, "record_id measures sent_at")
    # Synthetic records; the second has intentionally truncated JSON.
    valid_record = (5, '{"budget": "1.23455"}', "2025-02-01")
    malformed_record = (6, '{"budget": 1', "2025-02-01")
    run_batch(valid_record, valid_record, malformed_record)
    run_batch((900, "{}", "2030-01-01"))
    run_batch(malformed_record, valid_record, (1, '{"cpc": null}', "2025-01-01"))
    expected_facts = [
        (1.2346, parse_utc_timestamp("2025-02-01")),
        (0, parse_utc_timestamp("2030-01-01")),
    ]
    assert_rows(warehouse.read("adset_simulation"), "budget created_at", expected_facts)
    assert_rows(
        warehouse.read(FEED_QUARANTINE),
        "record_id status",
        [(6, "malformed"), (1, "bad_measure")],
    )
    assert_rows(
        warehouse.read(FEED_LOG),
        "record_id budget",
        [(1, None), (5, 1.2346), (6, None), (900, 0)],
    )


def test_product_upserts_apply_in_batch_id_and_line_order_with_stable_ids(
    stream, warehouse
):
    run_batch = stream(
        jobs.stream_product_upserts, PRODUCT_BATCHES, "batch_id line_no sku sale_price"
    )
    run_batch((5, 2, "B", 52), (5, 1, "B", 51), (9, 1, "A", -1))
    run_batch((4, 9, "B", 49), (3, 1, "a", 31), (9, 2, None, 1))
    columns = "product_id sku sale_price last_batch_id"
    assert_rows(
        LIVE_PRODUCTS.read(warehouse),
        columns,
        [(1, "A", 10, None), (2, "B", 52, 5), (3, "a", 31, 3)],
    )
    run_batch((5, 3, "B", 53), (-1, 1, "A", 11))
    assert_rows(
        LIVE_PRODUCTS.read(warehouse),
        columns,
        [(1, "A", 11, -1), (2, "B", 53, 5), (3, "a", 31, 3)],
    )
    assert_rows(
        warehouse.read(PRODUCT_QUARANTINE),
        "line_no reason",
        [(1, "negative_price"), (2, "null_value")],
    )
