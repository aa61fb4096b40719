import random
from collections import defaultdict
from pathlib import Path

import pytest

from adtally.errors import ConstraintViolation, MissingInput
from adtally.operators.runs import filter_latest_run
from adtally.plans.ads.kpis import KPI_COLUMNS, score_ads, get_top_ads, with_revenue
from adtally.plans.budget import jobs
from adtally.plans.budget.calibration import fit_click_elasticities
from adtally.plans.budget.forecast import forecast, lookup_ad_rates
from adtally.plans.budget.plan import PLAN_COLUMNS, build_budget_plan
from adtally.plans.budget.scenarios import (
    build_capped_plan,
    optimize_elastic_budgets,
    compute_budget_shift_by_campaign,
    sweep_thresholds,
)
from adtally.sources.schemas import AD_FACTS, CAMPAIGNS
from adtally.sources.tables import scan_table
from tests.support import assert_rows, collect_rows, table, write_table

COLUMNS = "ad_id budget cpc aov clicks conversions impresions"
ADS = {
    1: (1, 100, 2, 50, 50, 8, 1000),
    2: (2, 190, 0.5, 40, 380, 5, 7600),
    3: (3, 149, 0, 30, 0, 5, 0),
    4: (4, 140, 1, 70, 140, 2, 2800),
    5: (5, 0, 1, 110, 10, 1, None),
    6: (6, 321, 3, 60, 107, 0, 1070),
}


def example(spark, *ad_ids):
    return table(spark, AD_FACTS, COLUMNS, *[ADS[ad_id] for ad_id in ad_ids or ADS])


def test_kpis_match_expected_values(spark):
    expected = [
        (1, 0.05, 400, 12.5, 4, 300, 0.75, "rentable_10p"),
        (2, 0.05, 200, 38, 200 / 190, 10, 0.05, "mixto"),
        (3, 0, 150, 29.8, 150 / 149, 1, 1 / 150, "break_even"),
        (4, 0.05, 140, 70, 1, 0, 0, "no_rentable"),
        (5, 0, 110, 0, None, 110, 1, "rentable_10p"),
        (6, 0.1, 0, None, 0, -321, None, "no_rentable"),
    ]
    assert_rows(
        score_ads(example(spark)),
        "ad_id ctr revenue cpa roas margin margin_pct class_profit",
        expected,
    )
    assert collect_rows(get_top_ads(example(spark)), "ad_id") == [
        (1,),
        (5,),
        (2,),
        (3,),
        (4,),
    ]


class TestPlan:
    @pytest.mark.parametrize(
        ("model", "conversions"),
        [
            ("inverse_cpa", [19.2, 480 / 38, 0]),
            ("constant_cvr", [38.4, 480 / 76, None]),
        ],
    )
    def test_includes_ad_exactly_at_threshold(self, spark, model, conversions):
        expected = zip(
            [1, 2, 3], [480, 240, 180], [380, 50, 31], [240, 480, 0], conversions
        )
        plan = build_budget_plan(example(spark), model)
        assert_rows(
            plan,
            "ad_id new_budget delta_budget clicks_new conversions_new",
            list(expected),
        )

    def test_includes_top_ad_even_above_threshold(self, spark):
        assert_rows(
            build_budget_plan(example(spark, 1, 5)), "ad_id new_budget", [(1, 100)]
        )

    def test_zero_revenue_yields_null_budgets(self, spark):
        ads = example(spark, 6, 6)
        assert_rows(
            build_budget_plan(ads),
            "ad_id new_budget clicks_new margin_new",
            [(6, None, None, None)],
        )
        assert_rows(sweep_thresholds(ads), "kept_count revenue_new", [(1, None)] * 10)
        budget_shift = compute_budget_shift_by_campaign(
            ads, table(spark, CAMPAIGNS, "")
        )
        assert collect_rows(budget_shift) == [(1, None, 2, 1, 642, None)]

    def test_negative_total_revenue_reverses_threshold_comparison(
        self, spark, at_any_size
    ):
        ads = table(
            spark,
            AD_FACTS,
            "ad_id budget conversions aov",
            (1, 1, 1, 10),
            (2, 1, -1, 40),
            (3, 1, -1, 50),
        )
        assert_rows(build_budget_plan(ads), "ad_id new_budget", [(1, -1), (2, 4)])

    def test_empty_input_returns_empty_plan(self, spark):
        assert build_budget_plan(table(spark, AD_FACTS, "")).count() == 0

    def test_forecasts_externally_supplied_budgets(self, spark):
        budgets = spark.createDataFrame(
            [(1, 200), (9, 5)], "ad_id long, new_budget int"
        )
        forecast_df = forecast(
            lookup_ad_rates(budgets, example(spark, 1, 2, 2)), "constant_cvr"
        )
        assert_rows(forecast_df, "ad_id revenue_new", [(1, 800), (9, None)])
        with pytest.raises(ConstraintViolation):
            lookup_ad_rates(budgets, example(spark, 1, 1))


class TestPublishing:
    def test_second_snapshot_overwrites_all_outputs(self, spark, tmp_path, output):
        jobs.ads_snapshot(
            spark, write_table(tmp_path / "first", AD_FACTS, COLUMNS, ADS[1]), output
        )
        jobs.ads_snapshot(
            spark,
            write_table(tmp_path / "second", AD_FACTS, COLUMNS, *ADS.values()),
            output,
        )
        marts = {
            "snap_ads_kpis": (6, KPI_COLUMNS),
            "snap_ads_top5": (5, KPI_COLUMNS),
            "snap_budget_plan": (3, PLAN_COLUMNS),
        }
        for name, (count, columns) in marts.items():
            export_path = f"{output}/exports/{name}"
            export_dfs = [
                spark.read.parquet(f"{export_path}.parquet"),
                spark.read.csv(f"{export_path}.csv", header=True),
            ]
            for df in (spark.table(f"mart.{name}"), *export_dfs):
                assert (df.count(), tuple(df.columns)) == (count, columns)

    def test_missing_run_raises_without_writing_output(self, spark, tmp_path, output):
        with pytest.raises(MissingInput):
            jobs.ads_snapshot(
                spark, write_table(tmp_path, AD_FACTS, "run_ts", (None,)), output
            )
        assert not Path(output).exists()

    def test_backfill_overwrites_only_selected_runs(self, spark, tmp_path, output):
        columns = "run_ts budget conversions aov"
        first_source = write_table(
            tmp_path / "first",
            AD_FACTS,
            columns,
            ("2025-01-06", 10, 1, 1),
            ("1/3/25", 20, 1, 1),
        )
        second_source = write_table(
            tmp_path / "second",
            AD_FACTS,
            columns,
            ("2025-01-06", 11, 1, 1),
            ("1/3/25", 21, 1, 1),
        )
        jobs.budget_plan_backfill(spark, first_source, output)
        history = jobs.budget_plan_backfill(
            spark, second_source, output, runs=["1/3/25"]
        )
        assert_rows(history, "run_ts new_budget", [("2025-01-06", 10), ("1/3/25", 21)])
        remaining_history = jobs.budget_plan_backfill(
            spark, write_table(tmp_path / "third", AD_FACTS, ""), output, ["1/3/25"]
        )
        assert_rows(remaining_history, "run_ts new_budget", [("2025-01-06", 10)])


def solve_by_bisection(allocate, total_budget):
    """Return the allocations that sum to `total_budget`, using log-scale bisection.

    The sum of `allocate(multiplier)` must be non-decreasing in the multiplier.
    """
    low, high = 1e-80, 1e80
    for _ in range(200):
        mid = (low * high) ** 0.5
        low, high = (mid, high) if sum(allocate(mid)) < total_budget else (low, mid)
    return allocate(high)


def collect_ad_amounts(ads):
    rows = collect_rows(with_revenue(ads), "campaign_id ad_id budget revenue")
    return [
        (campaign_id, ad_id, float(budget), float(revenue))
        for campaign_id, ad_id, budget, revenue in rows
    ]


@pytest.fixture(params=["tiny", "awkward", "extreme"])
def one_run(request, spark):
    if request.param != "extreme":
        return filter_latest_run(
            scan_table(spark, request.getfixturevalue(request.param), AD_FACTS)
        )
    rng = random.Random(11)
    rows = [
        (
            rng.randrange(9),
            ad_id,
            *[round(10 ** rng.uniform(-4, 6), 4) for _ in range(2)],
            1,
        )
        for ad_id in range(200)
    ]
    plateau_rows = [(10, 1, 1, 1000, 1), (10, 2, 2, 1, 1)]
    return table(
        spark,
        AD_FACTS,
        "campaign_id ad_id budget aov conversions",
        *rows,
        *plateau_rows,
        (11, 1, 7, 3, 1),
    )


class TestBoundedPlans:
    def test_capped_plan_matches_bisection_reference(self, one_run, at_any_size):
        ads = collect_ad_amounts(one_run)
        eligible_ads = [
            (ad_id, budget, revenue)
            for _, ad_id, budget, revenue in ads
            if budget > 0 and revenue > 0
        ]
        allocations = solve_by_bisection(
            lambda multiplier: [min(2 * b, multiplier * r) for _, b, r in eligible_ads],
            sum(ad[2] for ad in ads),
        )
        expected = [
            (*ad, allocation) for ad, allocation in zip(eligible_ads, allocations)
        ]
        assert_rows(
            build_capped_plan(one_run), "ad_id budget revenue new_budget", expected
        )

    @pytest.mark.parametrize(
        ("idle_budget", "new_budgets"), [(1000, [20, 40]), (-30, [0, 0]), (-99, [0, 0])]
    )
    def test_capped_plan_handles_excess_or_non_positive_total_budget(
        self, spark, idle_budget, new_budgets
    ):
        rows = [(1, 10, 1, 5), (2, 20, 1, 7), (3, idle_budget, 0, 1)]
        plan = build_capped_plan(
            table(spark, AD_FACTS, "ad_id budget conversions aov", *rows)
        )
        assert_rows(plan, "ad_id new_budget", list(zip([1, 2], new_budgets)))

    def test_elastic_optimum_equalises_marginal_returns(self, one_run, at_any_size):
        ads_by_campaign, expected = defaultdict(list), []
        for campaign_id, ad_id, budget, revenue in collect_ad_amounts(one_run):
            if campaign_id is not None and budget > 0 and revenue > 0:
                ads_by_campaign[campaign_id].append((ad_id, budget, revenue))

        def compute_optimal_budgets(ads):
            def allocate(multiplier):
                unconstrained_budgets = [
                    (0.7 * r / b**0.7 * multiplier) ** (1 / 0.3) for _, b, r in ads
                ]
                return [
                    min(max(x, b / 2), 2 * b)
                    for x, (_, b, _) in zip(unconstrained_budgets, ads)
                ]

            return solve_by_bisection(allocate, sum(b for _, b, _ in ads))

        for campaign_id, ads in ads_by_campaign.items():
            expected += [
                (campaign_id, ad_id, b, x, r * (x / b) ** 0.7)
                for (ad_id, b, r), x in zip(ads, compute_optimal_budgets(ads))
            ]
        assert_rows(
            optimize_elastic_budgets(one_run),
            "campaign_id ad_id budget new_budget revenue_new",
            expected,
        )


def test_elasticity_requires_minimum_rows_and_varying_budgets(spark):
    sqrt_clicks = [(1, n * n, n) for n in range(1, 11)]
    constant_clicks = [(2, n, 1) for n in range(1, 11)]
    too_few_rows = [(3, n, n) for n in range(10)]
    constant_budget = [(4, 5, n) for n in range(1, 11)]
    ads = table(
        spark,
        AD_FACTS,
        "campaign_id budget clicks",
        *sqrt_clicks,
        *constant_clicks,
        *too_few_rows,
        *constant_budget,
    )
    assert_rows(
        fit_click_elasticities(ads), None, [(1, 10, 0.5, 0, 1), (2, 10, 0, 0, None)]
    )
