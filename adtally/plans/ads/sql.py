"""DuckDB reference queries for the ad reports, using the declared table names. Tests compare job output to these."""

CLEAN_ADS = """
cleaned AS (
    SELECT * REPLACE (coalesce(budget, 0) AS budget, coalesce(cpc, 0) AS cpc, coalesce(aov, 0) AS aov,
                      coalesce(clicks, 0) AS clicks, coalesce(conversions, 0) AS conversions,
                      coalesce(impresions, 0) AS impresions)
    FROM ad_simulation
),
ads AS (SELECT *, conversions::DECIMAL(38, 4) * aov AS revenue, revenue - budget AS margin FROM cleaned),
latest AS (SELECT * FROM ads WHERE run_ts = (SELECT max(run_ts) FROM ad_simulation))"""

AD_COLUMNS = """
ad_id, run_ts, campaign_id, adset_name, budget, cpc, aov, clicks, conversions, category_id, sku, impresions"""

_PROFIT_CLASS = """
CASE WHEN margin <= 0 THEN 'no_rentable' WHEN revenue = 0 THEN 'mixto'
     WHEN revenue < 0 OR margin * 100 <= revenue THEN 'break_even'
     WHEN margin * 10 >= revenue THEN 'rentable_10p' ELSE 'mixto' END"""

AD_KPIS = f"""
WITH {CLEAN_ADS}
SELECT {AD_COLUMNS},
       CASE WHEN impresions > 0 THEN clicks::DOUBLE / impresions ELSE 0 END AS ctr,
       revenue::DOUBLE AS revenue,
       CASE WHEN conversions > 0 THEN budget::DOUBLE / conversions END AS cpa,
       CASE WHEN budget > 0 THEN revenue::DOUBLE / budget END AS roas,
       margin::DOUBLE AS margin,
       CASE WHEN revenue > 0 THEN margin::DOUBLE / revenue END AS margin_pct,
       {_PROFIT_CLASS} AS class_profit
FROM latest"""

TOP_ADS_BY_MARGIN = f"{AD_KPIS} ORDER BY latest.margin DESC, {AD_COLUMNS} LIMIT 5"

TOP_ADS_PER_CAMPAIGN = f"""
WITH {CLEAN_ADS}
SELECT run_ts, campaign_id,
       (row_number() OVER (PARTITION BY run_ts, campaign_id ORDER BY ads.margin DESC, ad_id))::INT AS position,
       ad_id, margin::DOUBLE AS margin
FROM ads WHERE run_ts IS NOT NULL AND campaign_id IS NOT NULL
QUALIFY position <= 5"""

RATIOS_OF_TOTALS = """
coalesce(total_budget::DOUBLE / nullif(total_conversions, 0), 0) AS cpa,
coalesce(total_revenue::DOUBLE / nullif(total_budget, 0), 0) AS roas,
coalesce(total_budget::DOUBLE / nullif(total_clicks, 0), 0) AS cpc,
coalesce(total_clicks::DOUBLE / nullif(total_impressions, 0), 0) AS ctr"""

AD_KPI_CUBE = f"""
WITH {CLEAN_ADS},
totals AS (
    SELECT grouping(run_ts, category_id, class_profit)::INT AS rolled_up, run_ts, category_id, class_profit,
           count(*) AS ad_count, sum(budget) AS total_budget, sum(clicks) AS total_clicks,
           sum(impresions) AS total_impressions, sum(conversions) AS total_conversions,
           sum(revenue)::DOUBLE AS total_revenue
    FROM (SELECT *, {_PROFIT_CLASS} AS class_profit FROM ads)
    GROUP BY CUBE (run_ts, category_id, class_profit)
)
SELECT *, {RATIOS_OF_TOTALS} FROM totals WHERE ad_count > 0"""

AD_MARGIN_AFTER_COST = f"""
WITH {CLEAN_ADS},
by_sku AS (SELECT * FROM products QUALIFY product_id = min(product_id) OVER (PARTITION BY sku)),
costed AS (SELECT *, conversions::DECIMAL(38, 4) * unit_cost AS cost FROM latest LEFT JOIN by_sku USING (sku))
SELECT ad_id, campaign_id, sku, product_id, margin::DOUBLE AS margin, cost::DOUBLE AS goods_cost,
       (margin - cost)::DOUBLE AS net_margin,
       CASE WHEN product_id IS NOT NULL THEN margin > 0 AND margin <= cost END AS hidden_loss
FROM costed"""

AD_RUN_DIFF = f"""
WITH {CLEAN_ADS},
aged AS (SELECT *, dense_rank() OVER (ORDER BY run_ts DESC) AS age FROM ads WHERE run_ts IS NOT NULL),
sums AS (
    SELECT age, ad_id, sum(budget) AS budget, sum(revenue) AS revenue
    FROM aged WHERE ad_id IS NOT NULL GROUP BY ALL
)
SELECT ad_id, CASE WHEN b.age IS NULL THEN 'added' WHEN a.age IS NULL THEN 'removed' ELSE 'changed' END AS status,
       b.budget AS budget_before, a.budget AS budget_after,
       b.revenue::DOUBLE AS revenue_before, a.revenue::DOUBLE AS revenue_after
FROM (FROM sums WHERE age = 2) b FULL JOIN (FROM sums WHERE age = 1) a USING (ad_id)
WHERE b.budget IS DISTINCT FROM a.budget OR b.revenue IS DISTINCT FROM a.revenue"""

PROFIT_CLASS_TRANSITIONS = f"""
WITH {CLEAN_ADS},
sums AS (
    SELECT ad_id, run_ts, sum(budget) AS budget, sum(revenue) AS revenue, sum(margin) AS margin
    FROM ads WHERE ad_id IS NOT NULL AND run_ts IS NOT NULL GROUP BY ALL
),
moves AS (
    SELECT *, lag(to_class, 1, 'new') OVER (PARTITION BY ad_id ORDER BY run_ts) AS from_class
    FROM (SELECT *, {_PROFIT_CLASS} AS to_class FROM sums)
)
SELECT run_ts, from_class, to_class, count(*) AS ad_count, sum(budget) AS total_budget FROM moves GROUP BY ALL"""
