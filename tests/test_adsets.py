import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adtally.errors import MissingInput
from adtally.plans.adsets import incremental, jobs, rollups
from adtally.sources.schemas import ADSET_FACTS, ADSET_PRODUCTS, CAMPAIGNS, PRODUCTS
from adtally.sources.tables import scan_table
from adtally.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    assert_same,
    collect_rows,
    stopped_after_release,
    table,
    write_table,
)

COLUMNS = (
    "run_ts campaign_id adset_name product_id budget clicks conversions revenue margin"
)
FACTS = [
    ("2024-01-01", 1, "a", 10, 100, 50.8, 4.5, 400, 300),
    ("2024-01-02", 1, "a", 11, 50, 20, 1.5, 150, 100),
    ("2024-01-02", 2, "b", 12, 30, 10, 0, 0, -30),
    ("2024-01-02", 9, "c", 10, 20, 20, 5, 50, 30),
]
FIXED_CTR = {"low": 0.0625, "high": 0.0625}


@pytest.fixture
def facts(spark):
    return table(spark, ADSET_FACTS, COLUMNS, *FACTS)


class TestRollups:
    def test_by_id_truncates_counts_and_keeps_unknown_campaigns(self, facts):
        global_kpis = rollups.kpi_global(rollups.kpi_adset_by_id(facts, **FIXED_CTR))
        assert_rows(global_kpis, None, [(200, 600, 10, 100, 1600, 20, 3, 2, 0.0625)])
        assert collect_rows(rollups.rank_products_by_id(facts)) == [
            (1, 10, 450, 9),
            (2, 11, 150, 1),
            (3, 12, 0, 0),
        ]

    def test_by_name_keeps_fractional_counts_and_groups_duplicate_names(
        self, spark, facts
    ):
        campaigns = table(
            spark, CAMPAIGNS, "campaign_id campaign_name", (1, "Search"), (2, "Display")
        )
        products = table(
            spark,
            PRODUCTS,
            "product_id product_name",
            (10, "Collar"),
            (11, "Collar"),
            (12, "Piñata"),
        )
        global_kpis = rollups.kpi_global(
            rollups.kpi_adset_by_name(facts, campaigns, **FIXED_CTR)
        )
        assert_rows(
            global_kpis,
            None,
            [(180, 550, 6, 80.8, 1293, 30, 550 / 180, 180 / 80.8, 80.8 / 1293)],
        )
        assert collect_rows(rollups.rank_products_by_name(facts, products)) == [
            (1, "Collar", 600, 11),
            (2, "Piñata", 0, 0),
        ]

    def test_by_name_returns_zeros_when_no_campaigns_match(self, spark, facts):
        assert collect_rows(
            rollups.kpi_global(
                rollups.kpi_adset_by_name(facts, table(spark, CAMPAIGNS, ""))
            )
        ) == [(0,) * 9]

    def test_coerces_string_measures_to_numeric(self, facts):
        untyped_df = facts.withColumns({"clicks": F.lit("3.7"), "budget": F.lit("n/a")})
        assert_rows(
            rollups.kpi_global(rollups.kpi_adset_by_id(untyped_df)),
            "total_clicks total_budget",
            [(12, 0)],
        )


class TestImputation:
    def test_simulated_ctr_is_uniform_and_determines_impressions(self, spark, small):
        rows = collect_rows(jobs.impute_impressions(spark, small))
        ctr_by_key = {row[:4]: row[5] for row in rows}
        for *key, clicks, ctr, truncated, rounded in rows:
            assert ctr == ctr_by_key[tuple(key)]
            assert (truncated, rounded) == (
                int(int(clicks) / ctr),
                round(float(clicks) / ctr),
            )
        bucket_counts = Counter(math.floor(ctr * 100) for ctr in ctr_by_key.values())
        assert sorted(bucket_counts) == list(range(1, 10))
        assert all(
            abs(count / len(ctr_by_key) - 1 / 9) < 2 / math.sqrt(len(ctr_by_key))
            for count in bucket_counts.values()
        )

    def test_simulated_ctr_depends_only_on_seed_and_keys(self, facts):
        def collect_ctrs(df, **options):
            return set(
                collect_rows(
                    rollups.with_imputed_impressions(df, **options),
                    "campaign_id simulated_ctr",
                )
            )

        assert collect_ctrs(
            facts.filter("campaign_id = 1")
            .withColumn("clicks", F.lit(1))
            .repartition(3)
        ) < collect_ctrs(facts)
        assert collect_ctrs(facts, seed=1).isdisjoint(collect_ctrs(facts))


class TestPublishing:
    def test_csv_exports_use_consistent_imputed_impressions(
        self, spark, tiny, awkward, output
    ):
        jobs.kpi_report_by_id(spark, tiny, output)
        margins = collect_rows(
            jobs.kpi_report_by_id(spark, awkward, output), "total_margin"
        )
        assert margins == sorted(margins, reverse=True)

        def read_export(name):
            return spark.read.csv(
                f"{output}/exports/{name}.csv", header=True, multiLine=True, escape='"'
            )

        expected_df = jobs.impute_impressions(spark, awkward).agg(
            F.sum("impressions_truncated")
        )
        for name in ("kpi_adset", "kpi_campaign", "kpi_global"):
            assert_same(
                read_export(name).agg(F.sum(F.col("total_impressions").cast("long"))),
                expected_df,
            )
        assert_same(
            jobs.kpi_global_by_id(spark, awkward).select("total_impressions"),
            expected_df,
        )
        assert read_export("top_10_products").columns == [
            "product_id",
            "total_revenue",
            "total_conversions",
        ]

    def test_by_name_marts_are_built_from_unmodified_snapshots(
        self, spark, awkward, warehouse
    ):
        jobs.kpi_mart_by_name(spark, awkward, warehouse.root)
        for spec in (ADSET_FACTS, CAMPAIGNS, PRODUCTS):
            assert_same(
                warehouse.read(f"snapshot_{spec.name}"),
                scan_table(spark, awkward, spec),
            )
        assert_same(
            spark.table("mart.kpi_global_by_name"),
            jobs.kpi_global_by_name(spark, awkward),
        )
        assert_same(
            spark.table("mart.top_products_by_name"),
            jobs.top_products_by_name(spark, awkward),
        )

    @pytest.mark.parametrize(
        "job", [jobs.kpi_report_by_id, jobs.kpi_global_by_id, jobs.kpi_mart_by_name]
    )
    def test_empty_fact_table_raises_without_writing_output(
        self, spark, tmp_path, output, job
    ):
        for spec in (ADSET_FACTS, CAMPAIGNS, PRODUCTS):
            write_table(tmp_path, spec, "")
        with pytest.raises(MissingInput, match="adset_simulation"):
            job(spark, str(tmp_path), output)
        assert not Path(output).exists()

    def test_latest_run_view_reflects_appended_run(self, spark, facts, tmp_path):
        path = str(tmp_path / "adset_simulation.parquet")
        facts.write.parquet(path)
        assert jobs.adset_latest_run(spark, str(tmp_path)).count() == 3
        table(spark, ADSET_FACTS, "run_ts", ("2024-01-03",)).write.mode(
            "append"
        ).parquet(path)
        assert collect_rows(spark.table("v_adset_sim_last"), "run_ts") == [
            ("2024-01-03",)
        ]


class TestIncrements:
    def test_incremental_merge_matches_full_rebuild_and_is_idempotent(
        self, spark, awkward, warehouse, tmp_path
    ):
        facts = scan_table(spark, awkward, ADSET_FACTS)
        increments = [
            ("few", "budget > 50"),
            ("none", "false"),
            ("few", "budget > 50"),
            ("rest", "budget <= 50"),
        ]
        merged = [
            incremental.merge_increment(
                Warehouse(spark, warehouse.root), name, facts.filter(predicate)
            )
            for name, predicate in increments
        ]
        assert merged == [True, True, False, True]
        assert incremental.get_applied_increments(warehouse) == ["few", "none", "rest"]
        rebuilt_df = jobs.merge_kpi_increment(
            spark, awkward, str(tmp_path / "rebuilt"), "all"
        )
        assert_same(warehouse.read(incremental.CAMPAIGN_RUN_TOTALS), rebuilt_df)

    def test_retry_after_interruption_syncs_catalog(self, spark, facts, warehouse):
        incremental.merge_increment(warehouse, "first", facts)
        with stopped_after_release(), pytest.raises(InterruptedError):
            incremental.merge_increment(warehouse, "second", facts)
        assert not incremental.merge_increment(warehouse, "second", facts)
        assert_rows(
            spark.table(incremental.CAMPAIGN_RUN_TOTALS), "fact_count", [(2,)] * 4
        )

    def test_late_arriving_fact_rewrites_only_its_run_partition(self, facts, warehouse):
        incremental.merge_increment(warehouse, "first", facts)
        files_before = set(warehouse.read(incremental.CAMPAIGN_RUN_TOTALS).inputFiles())
        incremental.merge_increment(
            warehouse, "late", facts.filter("run_ts = '2024-01-01'")
        )
        totals = warehouse.read(incremental.CAMPAIGN_RUN_TOTALS)
        assert (
            len(files_before) == 2 and len(files_before & set(totals.inputFiles())) == 1
        )
        assert_rows(
            totals.filter("run_ts = '2024-01-01'"),
            "fact_count total_budget total_clicks",
            [(2, 200, 100)],
        )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_competing_groups_match_reference_connected_components(
    spark, request, tables, at_any_size
):
    source = request.getfixturevalue(tables)
    groups = []
    for adset, product in collect_rows(
        scan_table(spark, source, ADSET_PRODUCTS).dropna()
    ):
        overlapping = [
            group for group in groups if adset in group[0] or product in group[1]
        ]
        groups = [group for group in groups if group not in overlapping]
        groups.append(
            (
                {adset}.union(*[a for a, _ in overlapping]),
                {product}.union(*[p for _, p in overlapping]),
            )
        )
    expected = [
        (adset, min(adsets), len(adsets), len(products))
        for adsets, products in groups
        for adset in adsets
    ]
    assert_rows(jobs.competing_adset_groups(spark, source), None, expected)
