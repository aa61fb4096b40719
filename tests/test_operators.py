import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adtally.errors import ConstraintViolation, MissingInput
from adtally.operators import constraints, ordered
from adtally.operators.components import connected_components
from adtally.operators.prepare import limit_rows, require_rows
from adtally.operators.quantiles import approx_mass_cutoff, median_thresholds
from adtally.operators.runs import (
    filter_run,
    filter_latest_run,
    get_latest_run_id,
    require_latest_run,
    split_at_latest_run,
)
from adtally.operators.shrinkage import ShrinkageLevel, predict_shrunk_mean
from adtally.operators.sizing import HOT_KEY_ROWS_CONF, LARGE_INPUT_BYTES_CONF
from adtally.operators.skew import hot_key_hashes, join_many_to_many, join_dimension
from adtally.operators.upsert import assign_ids, upsert
from adtally.sources.schemas import AD_FACTS, ADSET_FACTS, CAMPAIGNS, PRODUCTS
from tests.support import (
    assert_rows,
    assert_same,
    parse_utc_timestamp,
    get_physical_plan,
    collect_rows,
    session_settings,
    table,
)


def get_max_partition_share(df, partition_col):
    sizes = [size for _, size in collect_rows(df.groupBy(partition_col).count())]
    return max(sizes) / sum(sizes)


class TestOrderedWindow:
    @pytest.mark.parametrize("groups", [[], ["group"]])
    def test_matches_native_window(self, spark, at_any_size, groups):
        rng = random.Random(3)
        df = spark.createDataFrame(
            [
                (
                    rng.choice([None, 1, rng.randrange(40)]),
                    step,
                    Decimal(rng.randint(-(10**9), 10**9)) / 10**8,
                    step if rng.random() < 0.02 else None,
                )
                for step in rng.sample(range(600), 600)
            ],
            "group int, step int, value decimal(36,8), rare int",
        )
        actual_df = ordered.ordered_window(
            df,
            groups,
            [ordered.descending("step")],
            number=ordered.row_number(),
            running=ordered.running_sum("value"),
            running_rare=ordered.running_sum("rare"),
            total=ordered.group_sum("value"),
            known=ordered.last_non_null("rare"),
            before=ordered.previous(F.col("step")),
            after=ordered.next_value(F.col("step")),
        )
        window = Window.partitionBy(*groups).orderBy(F.desc("step"))
        expected_df = df.select(
            "*",
            *[
                function.over(window)
                for function in (F.row_number(), F.sum("value"), F.sum("rare"))
            ],
            F.sum("value").over(Window.partitionBy(*groups)),
            *[
                function.over(window)
                for function in (F.last("rare", True), F.lag("step"), F.lead("step"))
            ],
        )
        assert_same(actual_df, expected_df)

    def test_range_partitioning_preserves_order_across_key_types(
        self, spark, as_if_huge
    ):
        df = spark.range(400).selectExpr(
            "id",
            "nullif(id % 3, 0) AS a",
            "elt(int(id % 4) + 1, NULL, '', '😀', '～') AS b",
            "elt(int(id % 5) + 1, NULL, 'NaN', '-0.0', '0.0', '-inf')::DOUBLE AS c",
            "timestamp_micros(id * 7 % 11) AS d",
        )
        sort_keys = ["a", ordered.descending("b"), ordered.nulls_last("c"), "d", "id"]
        window = Window.orderBy("a", F.desc("b"), F.asc_nulls_last("c"), "d", "id")
        numbered_df = ordered.ordered_window(
            df, [], sort_keys, number=ordered.row_number()
        )
        assert_same(
            numbered_df.select("id", "number"),
            df.select("id", F.row_number().over(window)),
        )

    def test_splits_identical_rows_regardless_of_compressed_size(self, spark):
        duplicates_df = spark.range(8000, numPartitions=16).select(
            F.lit(1).alias("group"), F.lit(5).alias("value")
        )
        with session_settings(
            spark, {LARGE_INPUT_BYTES_CONF: "0", HOT_KEY_ROWS_CONF: "100"}
        ):
            numbered_df = ordered.ordered_window(
                duplicates_df, ["group"], ["value"], number=ordered.row_number()
            )
        assert sorted(collect_rows(numbered_df, "number")) == [
            (number,) for number in range(1, 8001)
        ]
        assert (
            get_max_partition_share(
                spark.read.parquet(*numbered_df.inputFiles()), F.input_file_name()
            )
            < 0.3
        )

    def test_empty_input(self, spark):
        assert (
            ordered.ordered_window(
                spark.range(0), [], ["id"], number=ordered.row_number()
            ).count()
            == 0
        )


class TestLookup:
    @pytest.fixture
    def rows(self, spark):
        key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
        return spark.range(3000, numPartitions=8).select(key.alias("key"), "id")

    @pytest.fixture
    def dimension(self, spark):
        return spark.range(1, 3000, 2).select(
            F.col("id").cast("int").alias("key"), (F.col("id") * 2).alias("twice")
        )

    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    def test_matches_native_join(self, as_if_huge, rows, dimension, how):
        assert_same(
            join_dimension(rows, dimension, ["key"], how),
            rows.join(dimension, "key", how),
        )

    def test_spreads_hot_and_null_keys_across_partitions(
        self, as_if_huge, rows, dimension
    ):
        assert len(hot_key_hashes(rows, ["key"])) == 2
        assert (
            get_max_partition_share(
                rows.join(dimension, "key", "left"), F.spark_partition_id()
            )
            > 1 / 3
        )
        assert (
            get_max_partition_share(
                join_dimension(rows, dimension, ["key"]), F.spark_partition_id()
            )
            < 1 / 4
        )

    def test_many_to_many_join_handles_skew_on_either_side(
        self, spark, as_if_huge, rows
    ):
        key = (
            F.when(F.col("id") < 2, 7).when(F.col("id") < 900, 4).otherwise(F.col("id"))
        )
        left_df = spark.range(1500, numPartitions=8).select(
            key.alias("key"), F.col("id").alias("other")
        )
        joined_df = join_many_to_many(left_df, rows, ["key"])
        assert_same(joined_df, left_df.join(rows, "key"))
        assert (
            get_max_partition_share(left_df.join(rows, "key"), F.spark_partition_id())
            > 0.6
        )
        assert get_max_partition_share(joined_df, F.spark_partition_id()) < 0.4

    def test_broadcasts_small_dimension_without_salting(self, rows, dimension):
        plan = get_physical_plan(join_dimension(rows, dimension, ["key"]))
        assert "BroadcastHashJoin" in plan and "_salt" not in plan


class TestComponents:
    @pytest.mark.parametrize("partitions", [1, 8])
    def test_matches_in_memory_reference(self, spark, as_if_huge, partitions):
        rng = random.Random(5)
        chain = rng.sample(range(1000, 1300), 300)
        edges = (
            list(zip(chain, chain[1:]))
            + [(-(2**63), leaf) for leaf in range(2000, 2200)]
            + [(9999, 9999)]
        )
        edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(140)]
        rng.shuffle(edges)
        component_by_node = {}
        for a, b in edges:
            if a != b:
                merged = component_by_node.get(
                    a, frozenset([a])
                ) | component_by_node.get(b, frozenset([b]))
                component_by_node.update(dict.fromkeys(merged, merged))

        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long").repartition(partitions)
        )
        groups = collect_rows(
            components_df.groupBy("component").agg(F.collect_list("node"))
        )
        assert sorted(sorted(nodes) for _, nodes in groups) == sorted(
            map(sorted, set(component_by_node.values()))
        )
        assert all(component in nodes for component, nodes in groups)

    def test_no_edges(self, spark):
        assert (
            connected_components(spark.createDataFrame([], "a long, b long")).count()
            == 0
        )


class TestQuantiles:
    def test_median_thresholds_match_exact_median_split(self, spark, at_any_size):
        rng = random.Random(7)
        samples = {
            size: [rng.randint(-size, size) for _ in range(size)]
            for size in (1, 2, 3, 4, 50, 101)
        }
        df = spark.createDataFrame(
            [(size, v) for size, values in samples.items() for v in values],
            "n int, v int",
        )
        expected = [
            (n, min(v for v in values if v >= statistics.median(values)))
            for n, values in samples.items()
        ]
        assert_rows(median_thresholds(df, ["v"], ["n"]), "n v_threshold", expected)

    def test_mass_cutoff_stays_within_tolerance_for_clustered_values(self, spark):
        rng = random.Random(9)
        samples = {
            "spread": [
                Decimal(f"{rng.lognormvariate(3, 2) + 0.01:.4f}") for _ in range(2000)
            ],
            "crowded": [1000 + Decimal(rng.randrange(300)) / 10**5 for _ in range(500)]
            + [Decimal("1001.5")],
            "tied": [Decimal(5)] * 90
            + [Decimal("5.0001")] * 10
            + [Decimal("4.9999")] * 10,
            "single": [Decimal(3)],
        }
        df = spark.createDataFrame(
            [(g, v) for g, vs in samples.items() for v in vs],
            "g string, v decimal(36,8)",
        )
        cutoffs = collect_rows(approx_mass_cutoff(df, "v", ["g"], 0.75, 0.01))
        assert {group for group, *_ in cutoffs} == set(samples) and len(cutoffs) == len(
            samples
        )
        for group, count, total, cutoff in cutoffs:
            values = samples[group]
            assert (count, total) == (len(values), sum(values))
            assert sum(v for v in values if float(v) > cutoff) / total <= 0.76
            assert sum(v for v in values if float(v) >= cutoff) / total >= 0.74


def test_shrunk_mean_approaches_group_mean_as_group_grows(spark):
    history_df = spark.createDataFrame(
        [("big", 1.0)] * 8 + [("small", 0.0)] * 2, "key string, y double"
    )
    df = spark.createDataFrame([("big",), ("small",), ("new",), (None,)], "key string")
    levels = [ShrinkageLevel(("key",), prior_rows=2)]
    expected = [("big", 0.96), ("small", 0.4), ("new", 0.8), (None, 0.8)]
    assert_rows(
        predict_shrunk_mean(history_df, df, F.col("y"), levels, 0.5),
        "key prediction",
        expected,
    )
    assert_rows(
        predict_shrunk_mean(history_df.limit(0), df, F.col("y"), levels, 0.5),
        "prediction",
        [(0.5,)] * 4,
    )


class TestRuns:
    def test_run_ids_compare_lexicographically(self, spark):
        ads_df = table(
            spark,
            AD_FACTS,
            "run_ts",
            ("2025-06-09",),
            ("9/01/2020",),
            ("9/01/2020",),
            (None,),
        )
        assert get_latest_run_id(ads_df) == "9/01/2020"
        assert collect_rows(filter_latest_run(ads_df), "run_ts") == [("9/01/2020",)] * 2
        earlier_df, latest_df = split_at_latest_run(ads_df)
        assert_same(earlier_df, filter_run(ads_df, "2025-06-09"))
        assert_same(latest_df, filter_latest_run(ads_df))

    def test_ignores_null_run_ids(self, spark):
        ads_df = table(spark, AD_FACTS, "run_ts", (None,))
        assert filter_latest_run(ads_df).count() == 0
        with pytest.raises(MissingInput, match="ads holds no run"):
            require_latest_run(ads_df, "ads")


def test_limit_rows_and_require_rows(spark):
    assert [limit_rows(spark.range(5), limit).count() for limit in (None, 0, 2, 9)] == [
        5,
        5,
        2,
        5,
    ]
    with pytest.raises(MissingInput, match="sales has no rows"):
        require_rows(spark.range(0), "sales")


class TestConstraints:
    def test_omitted_columns_get_defaults_and_explicit_nulls_do_not(self, spark):
        now = parse_utc_timestamp("2025-03-01")
        df = spark.createDataFrame(
            [(1, "Search", "extra")],
            "campaign_id int, campaign_name string, note string",
        )
        assert collect_rows(constraints.conform_table(df, CAMPAIGNS, F.lit(now))) == [
            (1, "Search", 0, now)
        ]
        null_budget_df = constraints.conform_table(
            df.withColumn("budget", F.lit(None)), CAMPAIGNS
        )
        assert (
            constraints.find_null_violations(null_budget_df, CAMPAIGNS.required).count()
            == 1
        )
        with pytest.raises(ConstraintViolation, match="campaign_name"):
            constraints.conform_table(df.drop("campaign_name"), CAMPAIGNS)

    def test_checks_return_violating_rows(self, spark, at_any_size):
        rows = [(1, "A", -1), (2, "A", 0), (3, "a", None), (4, None, 1), (5, None, 1)]
        products_df = table(spark, PRODUCTS, "product_id sku sale_price", *rows)
        facts_df = table(spark, ADSET_FACTS, "product_id", (1,), (9,), (9,), (None,))
        assert_same(
            constraints.find_unique_violations(products_df, ["sku"]),
            products_df.filter("product_id <= 2"),
        )
        assert_same(
            constraints.find_rule_violations(products_df, F.col("sale_price") >= 0),
            products_df.filter("product_id = 1"),
        )
        assert_same(
            constraints.find_foreign_key_violations(
                facts_df, products_df, "product_id"
            ),
            facts_df.filter("product_id = 9"),
        )


class TestUpsert:
    @pytest.fixture
    def target(self, spark):
        rows = [(10, "A", "old", 1), (11, "B", "old", None)]
        return spark.createDataFrame(rows, "id long, k string, v string, at int")

    def test_only_listed_columns_are_updated(self, spark, target):
        batch_df = spark.createDataFrame(
            [("B", None, 2), ("C", "new", 2)], "k string, v string, at int"
        )
        expected = [(10, "A", "old", 1), (11, "B", None, None), (None, "C", "new", 2)]
        assert_rows(upsert(target, batch_df, "k", ["v"]), "id k v at", expected)

    @pytest.mark.parametrize("keys", [["C", "C"], [None]])
    def test_rejects_duplicate_or_null_keys(self, spark, target, keys):
        with pytest.raises(ConstraintViolation):
            upsert(
                target,
                spark.createDataFrame(
                    [(key, "new") for key in keys], "k string, v string"
                ),
                "k",
                ["v"],
            )

    def test_assigns_consecutive_ids_after_max_id(self, spark, at_any_size):
        df = spark.range(200).select(F.col("id").alias("line"))
        assert_rows(
            assign_ids(df, "id", 13, ["line"]),
            "line id",
            [(n, n + 14) for n in range(200)],
        )


def test_shrunk_mean_handles_sums_exceeding_64_bits(spark):
    history_df = spark.range(20).selectExpr("1 AS key", "1e12 AS target")
    result_df = predict_shrunk_mean(
        history_df,
        history_df.limit(1),
        F.col("target"),
        [ShrinkageLevel(("key",), 1)],
        0.0,
    )
    assert_rows(result_df, "prediction", [(1e12,)])
