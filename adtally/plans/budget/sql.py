"""DuckDB SQL versions of the budget plans, using the declared table names. Tests compare job output against them."""

from adtally.plans.ads.sql import AD_COLUMNS, CLEAN_ADS

# Requires a `ranked(part, percent, ...)` CTE and the tie-breaker columns in `ties`.
_PLAN_TEMPLATE = """
curve AS (
    SELECT *, row_number() OVER down AS position,
           sum(revenue) OVER (down ROWS UNBOUNDED PRECEDING) AS running,
           sum(revenue) OVER (PARTITION BY part) AS total, sum(budget) OVER (PARTITION BY part) AS pot
    FROM ranked WINDOW down AS (PARTITION BY part ORDER BY revenue DESC, {ties})
),
marked AS (
    SELECT *, position = 1 OR (total <> 0 AND sign(total) * running * 100 <= abs(total) * percent) AS in_cut
    FROM curve
),
plan AS (
    SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY part), 0) * pot AS new_budget,
           CASE WHEN cpc > 0 THEN new_budget / cpc ELSE 0 END AS clicks_new
    FROM marked WHERE in_cut
)"""

LATEST_PLAN = f"""
{CLEAN_ADS},
ranked AS (SELECT *, 0 AS part, 75 AS percent FROM latest),
{_PLAN_TEMPLATE.format(ties=AD_COLUMNS)}"""

_FORECAST_RETURN_COLUMNS = """
conversions_new * aov AS revenue_new, revenue_new - new_budget AS margin_new,
revenue_new - revenue AS delta_revenue, margin_new - margin AS delta_margin"""

BUDGET_PLAN = f"""
WITH {LATEST_PLAN}
SELECT ad_id, campaign_id, adset_name, sku, budget, revenue::DOUBLE AS revenue, margin::DOUBLE AS margin,
       CASE WHEN conversions > 0 THEN budget::DOUBLE / conversions END AS cpa,
       CASE WHEN budget > 0 THEN revenue::DOUBLE / budget END AS roas,
       CASE WHEN impresions > 0 THEN clicks::DOUBLE / impresions ELSE 0 END AS ctr,
       new_budget, new_budget - budget AS delta_budget,
       CASE WHEN budget > 0 THEN delta_budget / budget END AS delta_budget_pct,
       clicks_new, clicks_new / nullif(cpa, 0) AS conversions_new, {_FORECAST_RETURN_COLUMNS}
FROM plan"""

BUDGET_PLAN_CONSTANT_CVR = f"""
WITH {LATEST_PLAN}
SELECT position, ad_id, budget, revenue::DOUBLE AS revenue, new_budget, clicks_new,
       clicks_new * conversions / nullif(clicks, 0) AS conversions_new, {_FORECAST_RETURN_COLUMNS}
FROM plan"""

REVENUE_CUMULATIVE_SHARE = f"""
WITH {LATEST_PLAN}
SELECT position, ad_id, revenue::DOUBLE AS revenue, running::DOUBLE AS running_revenue,
       running::DOUBLE / nullif(total, 0) AS cum_share, in_cut
FROM marked"""

BUDGET_PLAN_PER_CAMPAIGN = f"""
WITH {CLEAN_ADS},
ranked AS (SELECT *, campaign_id AS part, 75 AS percent FROM latest WHERE campaign_id IS NOT NULL),
{_PLAN_TEMPLATE.format(ties="ad_id, budget")}
SELECT campaign_id, position, ad_id, budget, revenue::DOUBLE AS revenue, new_budget FROM plan"""

BUDGET_PLAN_PER_RUN = f"""
WITH {CLEAN_ADS},
ranked AS (SELECT *, run_ts AS part, 75 AS percent FROM ads WHERE run_ts IS NOT NULL),
{_PLAN_TEMPLATE.format(ties="ad_id")}
SELECT run_ts, position, ad_id, revenue::DOUBLE AS revenue, new_budget FROM plan"""

BUDGET_SHIFT_BY_CAMPAIGN = f"""
WITH {LATEST_PLAN}
SELECT campaign_id, campaign_name, count(*) AS ad_count, count(*) FILTER (in_cut) AS kept_count,
       sum(marked.budget) AS old_budget,
       coalesce(sum(revenue) FILTER (in_cut), 0)::DOUBLE / (SELECT nullif(sum(revenue), 0) FROM plan) * max(pot)
           AS new_budget
FROM marked LEFT JOIN campaigns USING (campaign_id)
GROUP BY campaign_id, campaign_name"""

PARETO_THRESHOLD_SWEEP = f"""
WITH {CLEAN_ADS},
ranked AS (SELECT *, percent AS part FROM (SELECT *, unnest(range(50, 100, 5))::INT AS percent FROM latest)),
{_PLAN_TEMPLATE.format(ties=AD_COLUMNS)}
SELECT percent AS threshold_pct, count(*) AS kept_count, sum(budget) AS kept_budget,
       sum(revenue)::DOUBLE AS kept_revenue,
       CASE WHEN sum(revenue) <> 0 THEN coalesce(sum(clicks_new * revenue / nullif(clicks, 0)), 0) END
           AS revenue_new
FROM plan GROUP BY percent"""

FORECAST_BACKTEST = f"""
WITH {CLEAN_ADS},
single AS (
    SELECT * FROM ads WHERE ad_id IS NOT NULL AND run_ts IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY ad_id, run_ts) = 1
),
forecasts AS (
    SELECT later.run_ts, later.conversions AS actual, unnest(['inverse_cpa', 'constant_cvr']) AS model,
           later.budget::DOUBLE / earlier.cpc * earlier.conversions / unnest([earlier.budget, earlier.clicks])
               AS forecast
    FROM single later ASOF JOIN single earlier ON later.ad_id = earlier.ad_id AND later.run_ts > earlier.run_ts
    WHERE earlier.budget > 0 AND earlier.cpc > 0 AND earlier.clicks > 0 AND earlier.conversions > 0
)
SELECT run_ts, model, count(*) AS pair_count, sum(forecast) AS forecast_conversions,
       sum(actual) AS actual_conversions, avg(abs(forecast - actual)) AS mean_abs_error
FROM forecasts GROUP BY ALL"""

PREVIOUS_PLAN_REFORECAST = f"""
WITH {CLEAN_ADS},
ranked AS (
    SELECT *, 0 AS part, 75 AS percent FROM ads WHERE run_ts IS NOT NULL
    QUALIFY dense_rank() OVER (ORDER BY run_ts DESC) = 2
),
{_PLAN_TEMPLATE.format(ties=AD_COLUMNS)},
today AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY ad_id) = 1)
SELECT position, ad_id, new_budget, clicks_new * plan.revenue / nullif(plan.clicks, 0) AS promised_revenue,
       CASE WHEN today.cpc > 0 THEN new_budget / today.cpc ELSE 0 END * today.revenue / nullif(today.clicks, 0)
           AS expected_revenue
FROM plan LEFT JOIN today USING (ad_id)"""

BUDGET_ELASTICITY = """
SELECT campaign_id, count(*) AS row_count, regr_slope(ln(clicks), ln(budget)) AS elasticity,
       regr_intercept(ln(clicks), ln(budget)) AS intercept,
       CASE WHEN count(DISTINCT clicks) > 1 THEN regr_r2(ln(clicks), ln(budget)) END AS r_squared
FROM ad_simulation WHERE campaign_id IS NOT NULL AND budget > 0 AND clicks > 0
GROUP BY campaign_id HAVING count(*) >= 10 AND count(DISTINCT budget) > 1"""

PROPOSAL_FORECASTS = f"""
WITH {CLEAN_ADS},
rates AS (SELECT DISTINCT ad_id, budget, cpc, aov, clicks, conversions FROM latest),
judged AS (
    SELECT proposal_id, ad_id, new_budget,
           CASE WHEN ad_id IS NULL OR new_budget IS NULL OR new_budget < 0 THEN 'invalid'
                WHEN count(budget) = 0 THEN 'unknown_ad' WHEN count(budget) > 1 THEN 'ambiguous_ad'
                ELSE 'forecast' END AS status
    FROM proposed_budgets LEFT JOIN rates USING (ad_id) GROUP BY proposal_id, ad_id, new_budget
)
SELECT * FROM judged LEFT JOIN (
    SELECT proposal_id, budget, CASE WHEN cpc > 0 THEN new_budget::DOUBLE / cpc ELSE 0 END AS clicks_new,
           clicks_new * conversions / nullif(clicks, 0) AS conversions_new, conversions_new * aov AS revenue_new,
           revenue_new - new_budget AS margin_new, (new_budget - budget)::DOUBLE AS delta_budget,
           revenue_new - conversions::DOUBLE * aov AS delta_revenue, delta_revenue - delta_budget AS delta_margin
    FROM judged JOIN rates USING (ad_id) WHERE status = 'forecast'
) USING (proposal_id)"""
