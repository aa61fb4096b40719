"""DuckDB reference queries for the ad-set reports, using the declared table names. Tests compare job output to these.

The rollups omit imputed impressions, which depend on a hash function that DuckDB does not provide.
"""

KPI_LEVELS_BY_ID = """
SELECT CASE WHEN grouping(adset_name) = 0 THEN 'adset' ELSE 'campaign' END AS level, campaign_id, adset_name,
       sum(budget) AS total_budget, sum(trunc(clicks))::BIGINT AS total_clicks,
       sum(trunc(conversions))::BIGINT AS total_conversions, sum(revenue) AS total_revenue,
       sum(margin) AS total_margin
FROM adset_simulation GROUP BY GROUPING SETS ((campaign_id, adset_name), (campaign_id))"""

KPI_LEVELS_BY_NAME = """
SELECT CASE WHEN grouping(adset_name) = 0 THEN 'adset' ELSE 'campaign' END AS level, adset_name, campaign_name,
       sum(facts.budget) AS total_budget, sum(clicks) AS total_clicks, sum(conversions) AS total_conversions,
       sum(revenue) AS total_revenue, sum(margin) AS total_margin
FROM adset_simulation facts JOIN campaigns USING (campaign_id)
GROUP BY GROUPING SETS ((campaign_name, adset_name), (campaign_name))"""

_KPI_GLOBAL_TEMPLATE = """
SELECT *, coalesce(total_budget::DOUBLE / nullif(total_conversions, 0), 0) AS cpa,
       coalesce(total_revenue::DOUBLE / nullif(total_budget, 0), 0) AS roas,
       coalesce(total_budget::DOUBLE / nullif(total_clicks, 0), 0) AS cpc
FROM (SELECT coalesce(sum(total_budget), 0) AS total_budget, coalesce(sum(total_revenue), 0) AS total_revenue,
             coalesce(sum(total_conversions), 0)::{count} AS total_conversions,
             coalesce(sum(total_clicks), 0)::{count} AS total_clicks
      FROM ({levels}) WHERE level = 'campaign')"""

KPI_GLOBAL_BY_ID = _KPI_GLOBAL_TEMPLATE.format(levels=KPI_LEVELS_BY_ID, count="BIGINT")
KPI_GLOBAL_BY_NAME = _KPI_GLOBAL_TEMPLATE.format(
    levels=KPI_LEVELS_BY_NAME, count="DECIMAL(38, 4)"
)

TOP_PRODUCTS_BY_ID = """
SELECT (row_number() OVER (ORDER BY sum(revenue) DESC, product_id))::INT AS position, product_id,
       sum(revenue) AS total_revenue, sum(trunc(conversions))::BIGINT AS total_conversions
FROM adset_simulation GROUP BY product_id QUALIFY position <= 10"""

TOP_PRODUCTS_BY_NAME = """
SELECT (row_number() OVER (ORDER BY sum(revenue) DESC, product_name))::INT AS position, product_name,
       sum(revenue) AS total_revenue, sum(conversions) AS total_conversions
FROM adset_simulation JOIN products USING (product_id) GROUP BY product_name QUALIFY position <= 10"""

NAMED_ADSET_FACTS = """
SELECT facts.*, campaign_name, product_name
FROM adset_simulation facts LEFT JOIN campaigns USING (campaign_id) LEFT JOIN products USING (product_id)"""

ADSET_LATEST_RUN = (
    "SELECT * FROM adset_simulation QUALIFY rank() OVER (ORDER BY run_ts DESC) = 1"
)

CAMPAIGN_RUN_TREND = """
WITH sums AS (
    SELECT campaign_id, run_ts, sum(budget) AS total_budget, sum(revenue) AS total_revenue,
           sum(margin) AS total_margin
    FROM adset_simulation GROUP BY ALL
)
SELECT campaign_id, campaign_name, run_ts, total_budget, total_revenue, total_margin,
       CASE WHEN budget > 0 THEN total_budget::DOUBLE / budget END AS budget_use,
       total_margin - lag(total_margin) OVER runs AS delta_margin,
       coalesce((sum(total_revenue) OVER (runs ROWS 2 PRECEDING))::DOUBLE
                / nullif(sum(total_budget) OVER (runs ROWS 2 PRECEDING), 0), 0) AS roas_3_runs
FROM sums LEFT JOIN campaigns USING (campaign_id)
WINDOW runs AS (PARTITION BY campaign_id ORDER BY run_ts)"""

SPEND_DIFFERENCES = """
WITH ads AS (
    SELECT run_ts, campaign_id, adset_name, count(*) AS n, coalesce(sum(budget), 0) AS spend FROM ad_simulation
    WHERE run_ts IS NOT NULL AND campaign_id IS NOT NULL AND adset_name IS NOT NULL GROUP BY ALL
),
facts AS (SELECT run_ts, campaign_id, adset_name, count(*) AS n, sum(budget) AS spend
          FROM adset_simulation GROUP BY ALL)
SELECT run_ts, campaign_id, adset_name,
       CASE WHEN facts.n IS NULL THEN 'only_ads' WHEN ads.n IS NULL THEN 'only_adsets' ELSE 'differs' END
           AS status,
       coalesce(ads.n, 0) AS ad_rows, coalesce(facts.n, 0) AS adset_rows,
       coalesce(ads.spend, 0) AS ad_budget, coalesce(facts.spend, 0) AS adset_budget
FROM ads FULL JOIN facts USING (run_ts, campaign_id, adset_name)
WHERE coalesce(abs(ads.spend - facts.spend) > 0.01, true)"""

INCONSISTENT_MEASURES = """
SELECT * REPLACE (implied_value::DOUBLE AS implied_value)
FROM (SELECT run_ts, campaign_id, adset_name, product_id,
             unnest(['budget', 'conversions', 'revenue', 'margin']) AS measure,
             unnest([budget, conversions, revenue, margin]) AS stored_value,
             unnest([clicks::DECIMAL(38, 4) * cpc, clicks::DECIMAL(38, 4) * cvr,
                     conversions::DECIMAL(38, 4) * aov, revenue::DECIMAL(38, 8) - budget]) AS implied_value
      FROM adset_simulation)
WHERE abs(stored_value - implied_value) > 0.1"""

ADSET_PRODUCT_COVERAGE = """
WITH planned AS (
    SELECT DISTINCT campaign_id, adset_name, product_id, true AS listed
    FROM adsets JOIN adset_product USING (adset_id)
    WHERE campaign_id IS NOT NULL AND adset_name IS NOT NULL AND product_id IS NOT NULL
),
ran AS (SELECT campaign_id, adset_name, product_id, sum(budget) AS spend FROM adset_simulation GROUP BY ALL)
SELECT campaign_id, count(listed) AS planned_count, count(*) FILTER (spend IS NULL) AS idle_count,
       count(*) FILTER (listed IS NULL) AS unplanned_count,
       coalesce(sum(spend) FILTER (listed IS NULL), 0) AS unplanned_budget
FROM planned FULL JOIN ran USING (campaign_id, adset_name, product_id) GROUP BY campaign_id"""

ATTRIBUTED_SALES = """
WITH paid AS (SELECT *, make_timestamp(epoch_us(created_at))::DATE AS day FROM adset_simulation WHERE budget > 0),
sold AS (
    SELECT product_id, make_timestamp(epoch_us(sold_at))::DATE AS day, sum(qty * unit_price) AS revenue
    FROM product_sales WHERE product_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT campaign_id, sum(budget) OVER (PARTITION BY sold.product_id, sold.day) AS live_budget,
           sold.revenue * coalesce(budget::DOUBLE / live_budget, 1) AS share
    FROM sold LEFT JOIN paid ON paid.product_id = sold.product_id AND sold.day BETWEEN paid.day AND paid.day + 13
)
SELECT *, (SELECT coalesce(fsum(share), 0) FROM shares WHERE shares.campaign_id IS NOT DISTINCT FROM own.campaign_id)
              AS attributed_revenue,
       (SELECT coalesce(fsum(share), 0) FROM shares WHERE shares.campaign_id = own.campaign_id) / ad_budget
              AS attributed_roas
FROM (
    SELECT campaign_id, sum(budget) AS ad_budget, sum(revenue) AS claimed_revenue FROM paid GROUP BY campaign_id
    UNION ALL SELECT NULL, NULL, NULL
) own"""
