"""Test job outputs against hand-calculated results for a small synthetic shop dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from adtally.errors import MissingInput
from adtally.plans.ads import jobs as ads
from adtally.plans.adsets import jobs as adsets
from adtally.plans.budget import jobs as budget
from adtally.plans.loading import jobs as loading
from adtally.plans.products import jobs as products
from adtally.plans.products.stock import compute_reorder_points
from adtally.sources import schemas
from tests.support import assert_rows, table, write_table

SOURCE_TABLES = [
    (
        schemas.CAMPAIGNS,
        "campaign_id campaign_name budget",
        [(1, "Search", 100), (2, "Video", 0)],
    ),
    (
        schemas.PRODUCTS,
        "product_id sku product_name sale_price unit_cost",
        [
            (10, "A", "Collar", 10, 9),
            (11, "B", "Leash", 20, 10),
            (12, "A", "Twin", 10, 0),
        ],
    ),
    (
        schemas.AD_FACTS,
        "run_ts ad_id campaign_id adset_name sku budget cpc clicks conversions aov impresions",
        [
            ("r1", 1, 1, "a", "A", 20, 2, 10, 5, 10, 100),
            ("r1", 2, 1, "a", "B", 10, 1, 10, 0, 10, 100),
            ("r2", 1, 1, "a", "A", 40, 4, 10, 6, 10, 100),
            ("r2", 2, 1, "a", "B", 10, 1, 10, 1, 30, 100),
            ("r2", 3, 2, "b", "a", 10, 0, 0, 1, 10, None),
            ("r2", 3, 2, "b", None, 10, 0, 0, None, 10, None),
        ],
    ),
    (
        schemas.ADSET_FACTS,
        "run_ts campaign_id adset_name product_id budget cpc clicks cvr conversions aov revenue margin created_at",
        [
            ("r1", 1, "a", 10, 30, 3, 10, 0.5, 5, 10, 50, 20, "2025-01-20T23:00"),
            ("r2", 1, "a", 10, 60, 6, 10, 0.5, 5, 10, 50.1, 7, "2025-02-02"),
            ("r2", 9, "c", 10, 10, 1, 10, 0, 0, 0, 0, -10, "2025-02-02"),
        ],
    ),
    (
        schemas.SALES,
        "product_id qty unit_price sold_at",
        [
            (10, 1, 10, "2025-01-01"),
            (10, 4, 10, "2025-02-02T23:59"),
            (10, 1, 7, "2025-02-03"),
            (11, 2, 20, "2025-01-15"),
            (11, -1, 20, "2025-02-01"),
            (99, 3, None, "2025-02-03"),
            (None, 9, 9, "2025-03-01"),
        ],
    ),
    (
        schemas.ADSETS,
        "adset_id campaign_id adset_name",
        [(1, 1, "a"), (1, 1, "a"), (2, 2, "b"), (3, 1, None)],
    ),
    (
        schemas.ADSET_PRODUCTS,
        "adset_id product_id",
        [(1, 10), (1, 11), (2, 10), (3, 10), (None, 10)],
    ),
    (
        schemas.CAMPAIGN_BATCHES,
        "line_no campaign_name budget",
        [(1, None, None), (2, "", 0), (3, "", 0), (4, None, 1)],
    ),
    (schemas.PRODUCT_BATCHES, "line_no sku unit_cost", [(1, "A", 1), (2, "a", None)]),
    (
        schemas.DELETE_REQUESTS,
        "campaign_id product_id",
        [(1, 10), (2, None), (9, None), (1, 77)],
    ),
    (
        schemas.PROPOSED_BUDGETS,
        "proposal_id ad_id new_budget",
        [(1, 1, 80), (2, 1, 0), (3, 3, 5), (4, 7, 5), (5, 3, -1), (6, None, 5)],
    ),
]

# Count, budget, clicks, impressions, conversions, revenue, CPA, ROAS, CPC and CTR, keyed by run and profit class.
CUBE = {
    ("r1", "rentable_10p"): (1, 20, 10, 100, 5, 50, 4, 2.5, 2, 0.1),
    ("r1", "no_rentable"): (1, 10, 10, 100, 0, 0, 0, 0, 1, 0.1),
    ("r2", "rentable_10p"): (2, 50, 20, 200, 7, 90, 50 / 7, 1.8, 2.5, 0.1),
    ("r2", "no_rentable"): (2, 20, 0, 0, 1, 10, 20, 0.5, 0, 0),
    ("r1", None): (2, 30, 20, 200, 5, 50, 6, 5 / 3, 1.5, 0.1),
    ("r2", None): (4, 70, 20, 200, 8, 100, 8.75, 10 / 7, 3.5, 0.1),
    (None, "rentable_10p"): (3, 70, 30, 300, 12, 140, 70 / 12, 2, 7 / 3, 0.1),
    (None, "no_rentable"): (3, 30, 10, 100, 1, 10, 30, 1 / 3, 3, 0.1),
    (None, None): (6, 100, 40, 400, 13, 150, 100 / 13, 1.5, 2.5, 0.1),
}
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
NOTHING = [None] * 8

EXPECTED = {
    ads.top_ads_per_campaign: [
        *[
            ("r1", 1, 1, 1, 30),
            ("r1", 1, 2, 2, -10),
            ("r2", 1, 1, 1, 20),
            ("r2", 1, 2, 2, 20),
        ],
        *[("r2", 2, 1, 3, 0), ("r2", 2, 2, 3, -10)],
    ],
    ads.ad_kpi_cube: [
        (
            4 * (run is None) + 2 * (category is None) + (kind is None),
            run,
            category,
            kind,
            *totals,
        )
        for (run, kind), totals in CUBE.items()
        for category in (1, None)
    ],
    ads.ad_margin_after_cost: [
        (1, 1, "A", 10, 20, 54, -34, True),
        (2, 1, "B", 11, 20, 10, 10, False),
        (3, 2, "a", None, 0, None, None, None),
        (3, 2, None, None, -10, None, None, None),
    ],
    ads.profit_class_transitions: [
        ("r1", "new", "rentable_10p", 1, 20),
        ("r1", "new", "no_rentable", 1, 10),
        ("r2", "rentable_10p", "rentable_10p", 1, 40),
        ("r2", "no_rentable", "rentable_10p", 1, 10),
        ("r2", "new", "no_rentable", 1, 20),
    ],
    budget.budget_plan_per_campaign: [(1, 1, 1, 40, 60, 50), (2, 1, 3, 10, 10, 20)],
    budget.revenue_cumulative_share: [
        (1, 1, 60, 60, 0.6, True),
        (2, 2, 30, 90, 0.9, False),
        (3, 3, 10, 100, 1, False),
        (4, 3, 0, 100, 1, False),
    ],
    budget.forecast_backtest: [
        ("r2", "inverse_cpa", 1, 5, 6, 1),
        ("r2", "constant_cvr", 1, 10, 6, 4),
    ],
    budget.reforecast_previous_plan: [(1, 1, 30, 75, 45)],
    budget.forecast_proposed_budgets: [
        (1, 1, 80, "forecast", 40, 20, 12, 120, 40, 40, 60, 20),
        (2, 1, 0, "forecast", 40, 0, 0, 0, 0, -40, -60, -20),
        (3, 3, 5, "ambiguous_ad", *NOTHING),
        (4, 7, 5, "unknown_ad", *NOTHING),
        (5, 3, -1, "invalid", *NOTHING),
        (6, None, 5, "invalid", *NOTHING),
    ],
    adsets.campaign_run_trend: [
        (1, "Search", "r1", 30, 50, 20, 0.3, None, 5 / 3),
        (1, "Search", "r2", 60, 50.1, 7, 0.6, -13, 100.1 / 90),
        (9, None, "r2", 10, 0, -10, None, None, 0),
    ],
    adsets.reconcile_ads_with_adsets: [
        ("r2", 1, "a", "differs", 2, 1, 50, 60),
        ("r2", 2, "b", "only_ads", 2, 0, 20, 0),
        ("r2", 9, "c", "only_adsets", 0, 1, 0, 10),
    ],
    adsets.audit_stored_measures: [("r2", 1, "a", 10, "margin", 7, -9.9)],
    adsets.adset_product_coverage: [(1, 2, 1, 0, 0), (2, 1, 1, 0, 0), (9, 0, 0, 1, 10)],
    adsets.named_adset_facts: [
        (30, "Search", "Collar"),
        (60, "Search", "Collar"),
        (10, None, "Collar"),
    ],
    adsets.attribute_sales_to_campaigns: [
        (1, 90, 100.1, 42, 42 / 90),
        (9, 10, 0, 5, 0.5),
        (None, None, None, 30, None),
    ],
    products.product_sales_pareto: [
        (10, 1, 57, 57 / 77, True),
        (11, 2, 20, 1, False),
        (99, 3, 0, 1, False),
    ],
    products.product_ad_return: [
        (10, "Collar", 100, 100.1, 57, 54, -97, 0.57),
        (11, "Leash", 0, 0, 20, 10, 10, None),
        (99, None, 0, 0, 0, None, None, None),
    ],
    products.segment_products: [
        (10, "Collar", 6, 10, "Estrella"),
        (11, "Leash", 1, 50, "Nicho"),
        (99, None, 3, 0, "Volumen"),
    ],
    products.segment_migration: [
        (JANUARY, "none", "Durmiente", 1),
        (JANUARY, "none", "Estrella", 1),
        (FEBRUARY, "Durmiente", "Estrella", 1),
        (FEBRUARY, "Estrella", "Nicho", 1),
        (FEBRUARY, "none", "Volumen", 1),
    ],
    # 34 days of history yield 21 rolling lead-time windows; the reorder point must cover demand in 20 of them.
    products.product_reorder_points: [
        (10, 10 / 21, 5, 4, 1, 36),
        (11, 28 / 21, 2, 2, 0, 20),
        (99, 3 / 21, 3, 0, 1, None),
    ],
    loading.check_required_values: [
        ("campaign_batches", 1, 1, "campaign_name"),
        ("campaign_batches", 1, 1, "budget"),
        ("campaign_batches", 1, 4, "campaign_name"),
        ("product_batches", 1, 2, "unit_cost"),
    ],
    loading.check_unique_keys: [
        ("ad_simulation", "r2", 3, None, None, 2),
        ("campaign_batches", None, None, 1, "", 2),
    ],
    loading.preview_deletions: [
        ("campaign_id", 1, 90, 100.1, 2),
        ("campaign_id", 2, 0, 0, 0),
        ("product_id", 10, 100, 100.1, 3),
    ],
}
COMPARED_COLUMNS = {adsets.named_adset_facts: "budget campaign_name product_name"}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("shop")
    for spec, columns, rows in SOURCE_TABLES:
        write_table(source_dir, spec, columns, *rows)
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(
                lambda job_fn: job_fn(spark, str(source_dir)).toArrow(), job
            )
            for job in EXPECTED
        }


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(outcomes, job):
    assert_rows(outcomes[job].result(), COMPARED_COLUMNS.get(job), EXPECTED[job])


def test_forecast_proposed_budgets_raises_when_no_run_exists(spark, tmp_path):
    write_table(tmp_path, schemas.PROPOSED_BUDGETS, "ad_id", (1,))
    with pytest.raises(MissingInput, match="no run"):
        budget.forecast_proposed_budgets(
            spark, write_table(tmp_path, schemas.AD_FACTS, "run_ts", (None,))
        )


@pytest.mark.parametrize(
    ("sales", "expected"),
    [([], []), ([(2, "2025-01-01"), (3, "2025-01-05")], [(1, 5, 5, 5, 0, None)])],
)
def test_history_shorter_than_lead_time_uses_single_window(spark, sales, expected):
    sales_df = table(spark, schemas.SALES, "qty sold_at", *sales)
    assert_rows(
        compute_reorder_points(sales_df, table(spark, schemas.PRODUCTS, "")),
        None,
        expected,
    )
