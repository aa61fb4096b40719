"""Tests for the physical plan properties that determine whether a job scales on a cluster."""

import re
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from adtally.operators import skew
from adtally.operators.pareto import cumulative_share, pareto_cut, within_share
from adtally.operators.sizing import (
    HOT_KEY_ROWS_CONF,
    LARGE_INPUT_BYTES_CONF,
    ROWS_PER_TASK_CONF,
)
from adtally.operators.skew import repartition_by_keys
from adtally.plans.ads import jobs as ads
from adtally.plans.ads.changes import class_transitions
from adtally.plans.adsets import jobs as adsets
from adtally.plans.adsets.rollups import kpi_adset_by_name
from adtally.plans.budget import jobs as budget
from adtally.plans.budget.calibration import backtest
from adtally.plans.loading import jobs as loading
from adtally.plans.products import jobs as products
from adtally.sources.schemas import AD_FACTS, ADSET_FACTS, CAMPAIGNS
from adtally.sources.tables import scan_table
from tests.support import (
    assert_rows,
    assert_same,
    parquet_writes,
    get_physical_plan,
    session_settings,
    table,
)

SMALL_TASK_CONF = {
    LARGE_INPUT_BYTES_CONF: "0",
    HOT_KEY_ROWS_CONF: "500",
    ROWS_PER_TASK_CONF: "500",
}


@pytest.fixture
def long_tail(spark):
    """Return two groups of rows with a long-tailed value distribution and many ties."""
    value = F.floor(1_000_000 / F.pow(F.col("id") + 20, 1.5)).cast("decimal(18,4)")
    return spark.range(4000, numPartitions=4).select(
        "id", (F.col("id") % 2).alias("group"), value.alias("value")
    )


@pytest.mark.parametrize(
    "job",
    [
        budget.budget_plan_constant_cvr,
        budget.budget_shift_by_campaign,
        budget.capped_budget_plan,
        ads.learn_impressions,
        products.segment_products,
        products.sales_margin_at_historic_cost,
        loading.coerce_measures,
        loading.suggest_sku_matches,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, tiny, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas", get_physical_plan(job(spark, tiny))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny):
    plan = get_physical_plan(budget.fit_budget_elasticity(spark, tiny))
    assert (
        "ReadSchema: struct<campaign_id:bigint,budget:decimal(18,4),clicks:decimal(18,4)>"
        in plan
    )
    assert "GreaterThan(budget,0.0000)" in plan
    assert "EqualTo(run_ts," in get_physical_plan(
        budget.budget_plan_per_campaign(spark, tiny)
    )


def test_run_partitioned_source_is_pruned_and_keeps_run_ids_as_strings(
    spark, tiny, tmp_path
):
    scan_table(spark, tiny, AD_FACTS).write.partitionBy("run_ts").parquet(
        str(tmp_path / "ad_simulation.parquet")
    )
    plan = get_physical_plan(budget.budget_plan_per_campaign(spark, str(tmp_path)))
    assert re.search(
        r"PartitionFilters: \[isnotnull\(run_ts#\d+\), \(run_ts#\d+ = ", plan
    )
    assert_same(
        scan_table(spark, str(tmp_path), AD_FACTS), scan_table(spark, tiny, AD_FACTS)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, tiny):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_physical_plan(ads.top_ads_per_campaign(spark, tiny)),
    )
    assert "TakeOrderedAndProject(limit=10" in get_physical_plan(
        adsets.top_products_by_name(spark, tiny)
    )


@pytest.mark.parametrize(
    "job",
    [adsets.named_adset_facts, ads.ad_margin_after_cost],
    ids=lambda job: job.__name__,
)
def test_dimensions_above_threshold_are_salted_not_broadcast(
    spark, tiny, as_if_huge, job
):
    plan = get_physical_plan(job(spark, tiny))
    assert "_salt" in plan and "Broadcast" not in plan


def test_repartitions_by_key_only_without_hot_keys(long_tail, as_if_huge):
    assert "Exchange" in get_physical_plan(repartition_by_keys(long_tail, ["id"]))
    assert "Exchange" not in get_physical_plan(
        repartition_by_keys(long_tail, ["group"])
    )


@pytest.mark.parametrize("size", [5_000, 20_000])
def test_partition_size_stays_bounded_as_input_grows(spark, size):
    with session_settings(spark, SMALL_TASK_CONF):
        counts_df = (
            repartition_by_keys(spark.range(size, numPartitions=4), ["id"])
            .groupBy(F.spark_partition_id())
            .count()
        )
        rows_per_task = counts_df.toArrow()["count"].to_pylist()
    assert sum(rows_per_task) == size
    assert 400 < max(rows_per_task) < 650


@pytest.mark.parametrize(
    "report", [class_transitions, backtest], ids=lambda report: report.__name__
)
def test_ad_history_is_shuffled_once_into_small_partitions(spark, report):
    measures = {
        "budget": "id % 47",
        "cpc": 2,
        "clicks": "id % 23",
        "conversions": "id % 7",
        "aov": 9,
        "impresions": 99,
    }
    history_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id DIV 5 AS ad_id",
        "string(id % 4) AS run_ts",
        *[
            f"CAST({value} AS decimal(18,4)) AS {name}"
            for name, value in measures.items()
        ],
    )
    expected = report(history_df).toArrow()
    with session_settings(spark, SMALL_TASK_CONF):
        result_df = report(history_df)
        [num_partitions] = re.findall(
            r"Exchange hashpartitioning\(ad_id[^)]*, (\d+)\)",
            get_physical_plan(result_df),
        )
        assert 36 <= int(num_partitions) <= 44
        assert_same(result_df, expected)


@pytest.mark.parametrize("share", [0.01, 0.75, 1.0])
def test_tail_pruning_does_not_change_pareto_cut(long_tail, as_if_huge, share):
    args = (long_tail, "value", ["id"], ["group"], ["id"])
    assert_same(
        pareto_cut(*args, share=share),
        cumulative_share(*args).where(within_share(share)),
    )


def test_pareto_cut_includes_negative_row_that_returns_cumulative_share_to_one(
    spark, at_any_size
):
    revenue_df = spark.sql("VALUES (1, 100.0), (2, 50.0), (3, 10.0), (4, -20.0)").toDF(
        "id", "value"
    )
    assert_rows(pareto_cut(revenue_df, "value", ["id"], share=1.0), "id", [(1,), (4,)])


def test_range_partitioned_window_shuffles_once(long_tail, as_if_huge):
    with parquet_writes() as writes:
        cumulative_share(long_tail, "value", ["id"])
    assert [get_physical_plan(df).count("Exchange") for _, df in writes] == [0, 1]


def test_snapshot_writes_scored_run_only_to_output_tables(spark, tiny, as_if_huge):
    with parquet_writes() as writes:
        budget.ads_snapshot(spark, tiny)
    assert not [
        path
        for path, df in writes
        if "class_profit" in df.columns and "snap_ads" not in path
    ]


def test_kpis_by_name_detect_hot_campaigns_only_after_aggregation(
    spark, tiny, as_if_huge
):
    with mock.patch.object(
        skew, "hot_key_hashes", return_value=[]
    ) as mock_hot_key_hashes:
        adsets.kpi_global_by_name(spark, tiny)
        assert not mock_hot_key_hashes.called
        kpi_adset_by_name(
            scan_table(spark, tiny, ADSET_FACTS), scan_table(spark, tiny, CAMPAIGNS)
        )
    assert all(
        "adtally-pin" in file
        for file in mock_hot_key_hashes.call_args.args[0].inputFiles()
    )


def test_pareto_cut_prunes_tail_before_ranking(spark, long_tail, as_if_huge):
    pareto_df = pareto_cut(long_tail, "value", ["id"])
    assert (
        spark.read.schema("id long").parquet(*pareto_df.inputFiles()).count()
        < 1.1 * pareto_df.count()
        < 400
    )


def test_cumulative_share_is_unaffected_by_task_retries(long_tail, as_if_huge):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    flaky_df = long_tail.mapInArrow(fail_first_attempt, long_tail.schema)
    assert_same(
        cumulative_share(flaky_df, "value", ["id"]),
        cumulative_share(long_tail, "value", ["id"]),
    )


def test_aqe_splits_skewed_partition_in_join_totals(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    df = spark.range(9000, numPartitions=4).selectExpr(
        "xxhash64(id) AS content", "if(id % 3 = 0, 0, id) AS key"
    )
    with session_settings(spark, skew_join_conf):
        joined_df = skew.join_totals(df, df.groupBy("key").count(), ["key"])
        assert (
            sorted(joined_df.toArrow()["count"].to_pylist())
            == [1] * 6000 + [3000] * 3000
        )
        assert "skew=true" in get_physical_plan(joined_df)
