import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.operators.runs import split_at_latest_run
from adtally.plans.ads import jobs, sql
from adtally.plans.ads.changes import diff_latest_runs
from adtally.plans.ads.estimates import QUANTILES, estimate_distinct_counts
from adtally.plans.ads.predictions import fill_impressions, loss_probabilities
from adtally.sources.schemas import AD_FACTS
from adtally.sources.tables import scan_table
from tests.support import assert_rows, collect_rows, run_sql, table

LATEST_RUN = "(SELECT max(run_ts) FROM ad_simulation)"


@pytest.fixture(params=["small", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def ads(spark, small):
    return scan_table(spark, small, AD_FACTS)


def test_csv_report_contains_rounded_kpis(spark, source):
    def to_csv_value(value):
        if value is None or isinstance(value, (str, int)):
            return None if value == "" else value
        return float(np.round(float(value), 2))

    report_df = jobs.ad_report_csv(spark, source)
    exact_kpis = collect_rows(run_sql(source, sql.AD_KPIS), " ".join(report_df.columns))
    assert_rows(report_df, None, [tuple(map(to_csv_value, row)) for row in exact_kpis])


def test_diff_of_single_run_marks_all_ads_as_added(spark):
    single_run_df = table(
        spark,
        AD_FACTS,
        "run_ts ad_id budget",
        ("a", 1, 5),
        ("a", None, 5),
        (None, 2, 5),
    )
    assert collect_rows(diff_latest_runs(single_run_df)) == [
        (1, "added", None, 5, None, 0)
    ]
    assert collect_rows(diff_latest_runs(single_run_df.limit(0))) == []


class TestEstimates:
    def test_quantiles_are_within_rank_error(self, spark, source):
        metrics_query = f"""
            WITH {sql.CLEAN_ADS}
            SELECT run_ts, unnest(['cpa', 'roas', 'ctr', 'margin']),
                   unnest([budget, revenue, clicks, margin])::DOUBLE,
                   unnest([conversions, budget, impresions, 1])::DOUBLE
            FROM ads WHERE run_ts IS NOT NULL"""
        values = defaultdict(list)
        for run, metric, numerator, denominator in collect_rows(
            run_sql(source, metrics_query)
        ):
            if denominator > 0:
                values[run, metric].append(numerator / denominator)

        estimates = collect_rows(jobs.approx_ad_kpi_quantiles(spark, source))
        assert sorted(row[:3] for row in estimates) == sorted(
            (*key, len(group)) for key, group in values.items()
        )
        for run, metric, count, *quantiles in estimates:
            ordered = sorted(values[run, metric])
            assert quantiles == sorted(quantiles)
            for probability, estimate in zip(QUANTILES.values(), quantiles):
                eps = abs(estimate) * 1e-9
                rank_error = 0.005 * count + 1
                min_rank = bisect_left(ordered, estimate - eps) + 1
                max_rank = bisect_right(ordered, estimate + eps)
                assert (
                    min_rank <= max_rank
                    and min_rank - rank_error
                    <= probability * count
                    <= max_rank + rank_error
                )

    def test_distinct_counts_are_within_tolerance(self, spark, source):
        counts_query = """
            SELECT run_ts, category_id, count(*),
                   count(DISTINCT ad_id), count(DISTINCT campaign_id), count(DISTINCT sku)
            FROM ad_simulation WHERE run_ts IS NOT NULL AND category_id IS NOT NULL GROUP BY CUBE (1, 2)"""
        expected = {
            row[:2]: row[2:] for row in collect_rows(run_sql(source, counts_query))
        }
        estimates = collect_rows(jobs.approx_distinct_advertised(spark, source))
        assert len(estimates) == len(expected)
        for run, category, row_count, *counts in estimates:
            exact_row_count, *exact_counts = expected[run, category]
            assert row_count == exact_row_count
            assert all(
                abs(count - exact) <= max(2, 0.05 * exact)
                for count, exact in zip(counts, exact_counts)
            )

    def test_distinct_counts_ignore_duplicates_and_row_order(self, spark, data_root):
        df = scan_table(spark, str(data_root / "sf0.1"), AD_FACTS).withColumn(
            "category_id", F.lit(1)
        )
        expected_df = estimate_distinct_counts(df)
        actual_df = estimate_distinct_counts(df.union(df).repartition(5))
        assert_rows(
            actual_df.drop("row_count"),
            None,
            collect_rows(expected_df.drop("row_count")),
        )

    def test_pareto_cutoffs_split_revenue_at_target_share(self, spark, source):
        query = f"WITH {sql.CLEAN_ADS} SELECT run_ts, list(revenue::DOUBLE) FROM ads WHERE revenue > 0 GROUP BY 1"
        revenues = dict(collect_rows(run_sql(source, query)))
        cutoffs = collect_rows(jobs.approx_pareto_cutoff(spark, source))
        assert sorted(row[0] for row in cutoffs) == sorted(revenues.keys() - {None})
        for run, count, total, cutoff in cutoffs:
            assert (count, total) == (
                len(revenues[run]),
                pytest.approx(sum(revenues[run])),
            )
            assert (
                sum(r for r in revenues[run] if r > cutoff * (1 + 1e-9)) <= 0.76 * total
            )
            assert (
                sum(r for r in revenues[run] if r >= cutoff * (1 - 1e-9))
                >= 0.74 * total
            )


class TestPredictions:
    def test_predicted_ctr_beats_mean_baseline_on_held_out_run(self, spark, small, ads):
        def log_ctr(clicks, impressions):
            return (
                math.log(clicks / impressions)
                if (clicks or 0) > 0 and (impressions or 0) > 0
                else None
            )

        history_df, latest_df = split_at_latest_run(ads)
        history_log_ctrs = [
            log_ctr(*row) for row in collect_rows(history_df, "clicks impresions")
        ]
        mean = fmean(value for value in history_log_ctrs if value is not None)
        predictions = collect_rows(
            jobs.learn_impressions(spark, small), "clicks impresions predicted_ctr"
        )
        pairs = [
            (log_ctr(*row), math.log(ctr))
            for *row, ctr in predictions
            if log_ctr(*row) is not None
        ]
        assert len(predictions) == latest_df.count()
        assert fmean((y - y_pred) ** 2 for y, y_pred in pairs) < 0.3 * fmean(
            (y - mean) ** 2 for y, _ in pairs
        )

    def test_imputes_only_missing_impressions(self, spark):
        history_df = table(spark, AD_FACTS, "clicks impresions", (5, 100))
        rows = [
            (1, 1, 10, 7),
            (2, None, 10, None),
            (None, 1, 10, -1),
            (4, 1, None, 0),
            (5, 1, -3, None),
        ]
        latest_df = table(spark, AD_FACTS, "ad_id campaign_id clicks impresions", *rows)
        expected = [(1, 7), (2, 200), (None, 200), (4, 0), (5, 0)]
        imputed_df = fill_impressions(history_df, latest_df).select(
            "ad_id", F.round("filled_impressions", 2)
        )
        assert_rows(imputed_df, None, expected)

    def test_predicted_ctr_is_bounded_with_invalid_or_empty_history(self, spark):
        invalid_df = table(spark, AD_FACTS, "clicks impresions", (500, 1))
        for history_df in (invalid_df, invalid_df.limit(0)):
            [(ctr,)] = collect_rows(
                fill_impressions(history_df, invalid_df), "predicted_ctr"
            )
            assert 0 < ctr <= 1

    def test_loss_probabilities_beat_base_rate_on_held_out_run(self, spark, small):
        base_rate_query = f"WITH {sql.CLEAN_ADS} SELECT avg((margin <= 0)::INT) FROM ads WHERE run_ts < {LATEST_RUN}"
        [(base_rate,)] = collect_rows(run_sql(small, base_rate_query))
        predictions = jobs.predict_unprofitable_ads(spark, small).toArrow()
        labels = run_sql(
            small,
            f"WITH {sql.CLEAN_ADS} SELECT ad_id, campaign_id, margin <= 0 FROM latest",
        )
        assert_rows(predictions, "ad_id campaign_id unprofitable", collect_rows(labels))
        pairs = collect_rows(predictions, "unprofitable loss_probability")
        assert all(0 <= probability <= 1 for _, probability in pairs)
        assert fmean((y - p) ** 2 for y, p in pairs) < 0.85 * fmean(
            (y - base_rate) ** 2 for y, _ in pairs
        )

    @pytest.mark.parametrize(
        ("model", "prediction"),
        [(fill_impressions, "predicted_ctr"), (loss_probabilities, "loss_probability")],
    )
    def test_predictions_are_independent_of_outcomes_and_partitioning(
        self, ads, request, model, prediction
    ):
        history_df, latest_df = split_at_latest_run(ads)
        expected = sorted(
            collect_rows(model(history_df, latest_df), f"ad_id {prediction}"), key=repr
        )
        request.getfixturevalue("as_if_huge")
        masked_df = latest_df.withColumns(
            dict.fromkeys(
                ["cpc", "aov", "clicks", "conversions", "impresions"], F.lit(1)
            )
        )
        assert (
            sorted(
                collect_rows(
                    model(history_df.repartition(5), masked_df), f"ad_id {prediction}"
                ),
                key=repr,
            )
            == expected
        )
