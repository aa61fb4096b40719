import pytest

from adtally.errors import ConstraintViolation, UnsafeOverwrite
from adtally.plans.loading import jobs, sql
from adtally.plans.loading.core import CORE_TABLES, open_warehouse
from adtally.plans.loading.deletion import apply_delete_requests
from adtally.plans.loading.dimensions import apply_batches
from adtally.plans.loading.feed import FEED_QUARANTINE
from adtally.plans.loading.findings import find_sku_near_matches
from adtally.plans.products.jobs import product_report
from adtally.sources.marts import snapshot_tables
from adtally.sources.schemas import (
    ADSET_FACTS,
    ADSET_FEED,
    CAMPAIGN_BATCHES,
    CAMPAIGNS,
    DELETE_REQUESTS,
    PRODUCT_BATCHES,
    PRODUCTS,
    SALES,
)
from adtally.sources.warehouse import Replace
from tests.support import (
    assert_matches_sql,
    assert_rows,
    snapshot_warehouse,
    parse_utc_timestamp,
    collect_rows,
    stopped_after_release,
    stopped_before_release,
    table,
    write_table,
)

LINE_COLUMNS = "batch_id line_no sku product_name sale_price submitted_at"


@pytest.fixture
def shop(spark, warehouse):
    facts = table(
        spark, ADSET_FACTS, "campaign_id product_id", (1, 10), (2, 10), (2, 13), (9, 10)
    )
    warehouse.publish(
        Replace(
            "campaigns",
            table(
                spark,
                CAMPAIGNS,
                "campaign_id campaign_name",
                (1, "Search"),
                (2, "Display"),
            ),
        ),
        Replace(
            "products",
            table(spark, PRODUCTS, "product_id sku", (10, "A-10"), (13, "A-13")),
        ),
        Replace("adset_simulation", facts),
    )
    return warehouse


def load_products(warehouse, *lines):
    apply_batches(
        warehouse,
        {"products": table(warehouse.spark, PRODUCT_BATCHES, LINE_COLUMNS, *lines)},
    )


class TestDimensions:
    def test_upsert_preserves_id_and_created_at_for_existing_keys(self, shop):
        load_products(
            shop,
            (2, 1, "A-14", "Leash XL", 35, "2025-02-01"),
            (1, 1, "A-10", "Collar XL", 120, "2025-03-01"),
            (1, 2, "A-14", "Leash", 30, "2025-03-01"),
        )
        original_ts = parse_utc_timestamp("2025-01-01")
        inserted_ts = parse_utc_timestamp("2025-03-01")
        expected = [
            (10, "Collar XL", 120, original_ts),
            (13, "x", 0, original_ts),
            (14, "Leash XL", 35, inserted_ts),
        ]
        assert_rows(
            shop.read("products"),
            "product_id product_name sale_price created_at",
            expected,
        )
        assert_rows(
            shop.read("products_load_log"),
            "batch_id inserted updated",
            [(1, 1, 1), (2, 0, 1)],
        )

    def test_invalid_batch_is_quarantined_and_not_applied(self, shop):
        invalid_lines = {
            "null_value": ("B", None, -1),
            "negative_price": ("A-10", "b", -1),
            "repeated_key": ("A-10", "b", 1),
        }
        batches = [[("A-10", "sound", 5), line] for line in invalid_lines.values()]
        lines = [
            (batch_id, line_no, *line, "2025-02-01")
            for batch_id, batch in enumerate(batches)
            for line_no, line in enumerate(batch)
        ]
        load_products(shop, *lines)
        assert_rows(
            shop.read("products"), "sku product_name", [("A-10", "x"), ("A-13", "x")]
        )
        assert_rows(
            shop.read("products_rejected_lines"),
            "batch_id status",
            list(enumerate(invalid_lines)) * 2,
        )

    def test_replayed_batch_does_not_overwrite_newer_batch(self, shop):
        first = (1, 1, "A-10", "first", 1, "2025-02-01")
        second = (2, 1, "A-10", "second", 1, "2025-02-02")
        for line in (first, second, first):
            load_products(shop, line)
        assert_rows(shop.read("products"), "product_name", [("second",), ("x",)])

    @pytest.mark.parametrize("loads", [[[2], [1, 2], [3]], [[3], [1], [2]]], ids=str)
    def test_out_of_order_loads_match_single_load_values(self, shop, loads):
        skus_by_batch = {1: ["A-10", "A-13", "new"], 2: ["A-10", "new"], 3: ["new"]}
        for batch_ids in loads:
            load_products(
                shop,
                *[
                    (b, n, sku, "x", b, "2025-02-01")
                    for b in batch_ids
                    for n, sku in enumerate(skus_by_batch[b])
                ],
            )
        assert_rows(
            shop.read("products"),
            "sku sale_price",
            [("A-10", 2), ("A-13", 1), ("new", 3)],
        )

    def test_corrected_batch_is_applied_and_replay_is_noop(self, shop):
        corrected_line = (1, 1, "A-10", "x", 5, "2025-02-01")
        load_products(
            shop,
            (1, 1, "A-10", "x", -5, "2025-02-01"),
            (2, 1, None, "x", 1, "2025-02-01"),
        )
        load_products(shop, corrected_line)
        assert_rows(shop.read("products"), "sku sale_price", [("A-10", 5), ("A-13", 0)])
        assert_rows(
            shop.read("products_load_log"),
            "batch_id status",
            [(1, "applied"), (2, "null_value")],
        )
        assert_rows(shop.read("products_rejected_lines"), "batch_id", [(2,)])
        with stopped_before_release():
            load_products(shop, corrected_line)

    def test_seed_table_with_duplicate_key_raises(self, spark, tmp_path, warehouse):
        write_table(
            tmp_path,
            CAMPAIGNS,
            "campaign_id campaign_name",
            (1, "Search"),
            (2, "Search"),
        )
        with pytest.raises(ConstraintViolation, match="Search"):
            jobs.upsert_campaigns(
                spark, write_table(tmp_path, CAMPAIGN_BATCHES, ""), warehouse.root
            )
        assert warehouse.tables() == []

    def test_deleted_product_id_is_not_reused(self, spark, shop):
        apply_delete_requests(
            shop, table(spark, DELETE_REQUESTS, "campaign_id product_id", (None, 13))
        )
        load_products(shop, (1, 1, "A-13", "back again", 1, "2025-02-01"))
        assert_rows(
            shop.read("products"), "product_id sku", [(10, "A-10"), (14, "A-13")]
        )

    def test_first_load_creates_tables_and_view(
        self, spark, tmp_path, warehouse, caplog
    ):
        source = tmp_path / "source"
        batch = table(
            spark, CAMPAIGN_BATCHES, "line_no campaign_name", (1, "Video"), (2, "Radio")
        )
        batch.drop("budget").write.parquet(str(source / "campaign_batches.parquet"))
        load_log = jobs.load_dimensions(spark, str(source), warehouse.root)
        assert collect_rows(load_log) == [("campaigns", 1, 2, "applied", 2, 0)]
        assert "no product_batches" in caplog.text
        expected = [(1, "Video", 0), (2, "Radio", 0)]
        assert_rows(
            spark.table("warehouse.campaigns"),
            "campaign_id campaign_name budget",
            expected,
        )
        for name, spec in (("products", PRODUCTS), ("v_adset_sim_last", ADSET_FACTS)):
            created_df = spark.table(f"warehouse.{name}")
            assert (created_df.dtypes, created_df.count()) == (
                table(spark, spec, "").dtypes,
                0,
            )

        jobs.load_dimensions(
            spark, write_table(source, PRODUCT_BATCHES, "sku", ("A",)), warehouse.root
        )
        write_table(
            source,
            ADSET_FEED,
            "record_id run_ts measures",
            (1, "run 1", "{}"),
            (2, "run 2", "{}"),
        )
        jobs.load_adset_runs(spark, str(source), warehouse.root)
        assert collect_rows(
            spark.table("warehouse.v_adset_sim_last"), "run_ts budget"
        ) == [("run 2", 0)]


def test_delete_cascades_to_facts_and_preserves_existing_orphans(spark, shop):
    requests = table(
        spark,
        DELETE_REQUESTS,
        "campaign_id product_id",
        (1, 13),
        (1, None),
        (9, None),
        (None, None),
    )
    apply_delete_requests(shop, requests)
    assert collect_rows(shop.read("campaigns"), "campaign_id") == [(2,)]
    assert collect_rows(shop.read("products"), "product_id") == [(10,)]
    assert_rows(
        shop.read("adset_simulation"), "campaign_id product_id", [(2, 10), (9, 10)]
    )


@pytest.mark.parametrize("repoints", [1, 2])
def test_interrupted_catalog_update_exposes_no_facts_of_deleted_parents(
    spark, tmp_path, shop, repoints
):
    source = write_table(tmp_path, DELETE_REQUESTS, "campaign_id product_id", (1, 13))
    with stopped_after_release(repoints), pytest.raises(InterruptedError):
        jobs.cascade_delete(spark, source, shop.root)
    assert_rows(
        spark.table("warehouse.adset_simulation"),
        "campaign_id product_id",
        [(2, 10), (9, 10)],
    )
    open_warehouse(spark, source, shop.root, *CORE_TABLES)
    assert [
        spark.table(f"warehouse.{name}").count() for name in ("campaigns", "products")
    ] == [1, 1]


class TestInitialLoad:
    @pytest.fixture
    def source(self, tmp_path):
        write_table(
            tmp_path,
            CAMPAIGNS,
            "campaign_id campaign_name budget",
            (1, "a", -1),
            (2, "A", 2),
            (7, "a", 4),
        )
        write_table(
            tmp_path,
            PRODUCTS,
            "product_id sku sale_price",
            (1, "s", -1),
            (2, "s", 2),
            (3, "s", 4),
        )
        facts = [
            ("r1", 1, 2, 1),
            ("r2", 2, 2, 2),
            ("r2", 2, 2, 2),
            ("r3", 7, 1, 8),
            ("r3", 1, 3, 16),
        ]
        return write_table(
            tmp_path, ADSET_FACTS, "run_ts campaign_id product_id budget", *facts
        )

    def test_retry_after_interruption_loads_or_rejects_every_row(
        self, spark, source, warehouse
    ):
        with stopped_after_release(1), pytest.raises(InterruptedError):
            jobs.initial_warehouse_load(spark, source, warehouse.root)
        expected = [
            ("campaigns", None, "loaded", 2, 1),
            ("campaigns", None, "repeated_key", 1, 4),
            ("products", None, "negative_price", 1, -1),
            ("products", None, "loaded", 1, 2),
            ("products", None, "repeated_key", 1, 4),
            ("adset_simulation", "r1", "loaded", 1, 1),
            ("adset_simulation", "r2", "loaded", 2, 4),
            ("adset_simulation", "r3", "unknown_campaign", 1, 8),
            ("adset_simulation", "r3", "unknown_product", 1, 16),
            ("v_adset_sim_last", "r2", "loaded", 2, 4),
        ]
        assert_rows(
            jobs.initial_warehouse_load(spark, source, warehouse.root), None, expected
        )

        jobs.load_adset_runs(
            spark,
            write_table(source, ADSET_FEED, "product_id measures", (2, "{}")),
            warehouse.root,
        )
        assert collect_rows(spark.table("warehouse.v_adset_sim_last"), "run_ts") == [
            ("x",)
        ]
        upserted_df = jobs.upsert_campaigns(
            spark, write_table(source, CAMPAIGN_BATCHES, "budget", (1,)), warehouse.root
        )
        assert_rows(upserted_df, "campaign_id", [(1,), (2,), (8,)])

    def test_populated_warehouse_raises_unsafe_overwrite(self, spark, source, shop):
        with pytest.raises(UnsafeOverwrite):
            jobs.initial_warehouse_load(spark, source, shop.root)


@pytest.mark.parametrize(
    "job", [jobs.load_dimensions, jobs.load_adset_runs, jobs.cascade_delete]
)
def test_job_is_atomic_and_idempotent(spark, awkward, warehouse, job):
    open_warehouse(spark, awkward, warehouse.root, *CORE_TABLES)
    before = snapshot_warehouse(warehouse)
    with stopped_before_release(), pytest.raises(InterruptedError):
        job(spark, awkward, warehouse.root)
    assert snapshot_warehouse(warehouse) == before

    job(spark, awkward, warehouse.root)
    after = snapshot_warehouse(warehouse)
    job(spark, awkward, warehouse.root)
    assert before != after == snapshot_warehouse(warehouse)


def test_rejected_records_are_quarantined_unchanged(spark, awkward, warehouse):
    jobs.load_adset_runs(spark, awkward, warehouse.root)
    columns = ", ".join([*ADSET_FEED.columns, "status"])
    rejected_sql = f"WITH {sql.VALIDATED_RECORDS} SELECT {columns} FROM judged WHERE status <> 'loaded'"
    assert_matches_sql(warehouse.read(FEED_QUARANTINE), awkward, rejected_sql)
    assert warehouse.read(FEED_QUARANTINE).select("status").distinct().count() == 5


def test_report_reads_loaded_and_snapshot_tables(spark, shop):
    snapshot_tables(shop, {"products": table(spark, PRODUCTS, "sku", ("outdated",))})
    snapshot_tables(
        shop, {"product_sales": table(spark, SALES, "product_id qty", (14, 3))}
    )
    load_products(shop, (1, 1, "A-14", "Leash", 30, "2025-03-01"))
    assert collect_rows(
        product_report(spark, shop.root), "product_name sales_volume"
    ) == [("Leash", 3)]


def test_orphaned_rows_are_stored_with_all_columns(spark, awkward, warehouse):
    jobs.check_foreign_keys(spark, awkward, warehouse.root)
    orphans_sql = "SELECT * FROM product_sales WHERE product_id NOT IN (SELECT product_id FROM products)"
    assert_matches_sql(
        warehouse.read("product_sales_orphans_by_product_id"), awkward, orphans_sql
    )
    assert len(warehouse.tables()) == 4


def test_sku_matching_normalizes_only_case_whitespace_and_unicode_form(
    spark, at_any_size
):
    products = table(
        spark,
        PRODUCTS,
        "product_id sku",
        (1, "CAF\u00c9"),
        (2, "AB"),
        (3, "ab"),
        (4, "カ1"),
    )
    skus = [
        " cafe\u0301\t",
        "CAFE",
        "Ab",
        "Ab",
        "ab",
        "A B",
        "か1",
        "ｶ1",
        "ａｂ",
        "A\x01B",
        "A\u200bB",
    ]
    lines = table(spark, PRODUCT_BATCHES, "sku", *[(sku,) for sku in skus])
    expected = [(" cafe\u0301\t", 1, 1, 1), ("Ab", 2, 2, 2)]
    assert_rows(
        find_sku_near_matches({"lines": lines}, products),
        "sku row_count product_id candidate_count",
        expected,
    )
