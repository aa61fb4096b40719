"""DuckDB reference SQL for the product reports, using the declared table names. Tests compare job output to it."""

from adtally.plans.loading.sql import VALID_PRODUCT_LINES

SALES_TOTALS = """
coalesce(sum(qty * unit_price), 0) AS total_revenue, count(sale_id) AS sales_frequency,
coalesce(sum(qty), 0)::BIGINT AS sales_volume"""

PRODUCT_REPORT = f"""
SELECT product_id, product_name, {SALES_TOTALS},
       coalesce((sale_price - unit_cost)::DOUBLE / nullif(sale_price, 0), 0) * 100 AS profit_margin_pct
FROM product_sales LEFT JOIN products USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id, product_name, sale_price, unit_cost"""

PRODUCT_SALES_PARETO = f"""
SELECT product_id, position, total_revenue, running::DOUBLE / nullif(total, 0) AS cum_share,
       position = 1 OR (total <> 0 AND sign(total) * running * 4 <= abs(total) * 3) AS in_cut
FROM (SELECT *, row_number() OVER down AS position, sum(total_revenue) OVER down AS running,
             sum(total_revenue) OVER () AS total
      FROM ({PRODUCT_REPORT}) WINDOW down AS (ORDER BY total_revenue DESC, product_id))"""

PRODUCT_AD_RETURN = """
WITH advertised AS (
    SELECT product_id, sum(budget) AS spend, sum(revenue) AS claimed FROM adset_simulation GROUP BY product_id
),
sold AS (
    SELECT product_id, sum(qty * unit_price) AS takings, sum(qty) FILTER (unit_price IS NOT NULL)::BIGINT AS units
    FROM product_sales WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, product_name, coalesce(spend, 0) AS ad_budget, coalesce(claimed, 0) AS ad_revenue,
       coalesce(takings, 0) AS sales_revenue, (coalesce(units, 0) * unit_cost)::DECIMAL(38, 4) AS goods_cost,
       sales_revenue - goods_cost - ad_budget AS net_margin,
       CASE WHEN ad_budget > 0 THEN sales_revenue::DOUBLE / ad_budget END AS sales_per_budget
FROM advertised FULL JOIN sold USING (product_id) LEFT JOIN products USING (product_id)"""

# Expects `volumes(part, product_id, sales_volume)`. The margin is rounded to integer millionths of a percent.
_SEGMENTATION_CTES = """
margins AS (
    SELECT product_id, ((sale_price::DECIMAL(38, 4) - unit_cost) * 10000)::HUGEINT AS gain,
           nullif((sale_price::DECIMAL(38, 4) * 10000)::HUGEINT, 0) AS price,
           sign(gain * price) * ((abs(gain) * 200000000 + abs(price)) // (2 * abs(price))) AS millionths
    FROM products
),
compared AS (
    SELECT *, sales_volume >= median(sales_volume) OVER (PARTITION BY part) AS sells,
           coalesce(millionths, 0) >= median(coalesce(millionths, 0)) OVER (PARTITION BY part) AS earns
    FROM volumes LEFT JOIN margins USING (product_id)
),
segmented AS (
    SELECT *, CASE WHEN sells AND earns THEN 'Estrella' WHEN earns THEN 'Nicho' WHEN sells THEN 'Volumen'
                   ELSE 'Durmiente' END AS segment
    FROM compared
)"""

PRODUCT_SEGMENTS = f"""
WITH volumes AS (SELECT *, 0 AS part FROM ({PRODUCT_REPORT})), {_SEGMENTATION_CTES}
SELECT product_id, product_name, sales_volume, profit_margin_pct, segment FROM segmented"""

SEGMENT_MIGRATION = f"""
WITH volumes AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(sold_at)))::DATE AS part, product_id,
           coalesce(sum(qty), 0) AS sales_volume
    FROM product_sales WHERE product_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL
), {_SEGMENTATION_CTES}
SELECT later.part AS month_start, coalesce(earlier.segment, 'none') AS from_segment,
       later.segment AS to_segment, count(*) AS product_count
FROM segmented later LEFT JOIN segmented earlier
  ON later.product_id = earlier.product_id AND later.part = earlier.part + INTERVAL 1 MONTH
GROUP BY ALL"""

PRODUCT_PRICE_HISTORY = f"""
WITH {VALID_PRODUCT_LINES},
states AS (
    SELECT sku, NULL AS batch_id, product_name, sale_price, unit_cost, created_at AS valid_from FROM products
    UNION ALL
    SELECT sku, batch_id, product_name, sale_price, unit_cost, submitted_at FROM product_lines
),
changes AS (
    SELECT * FROM states WINDOW history AS (PARTITION BY sku ORDER BY batch_id NULLS FIRST)
    QUALIFY product_name IS DISTINCT FROM lag(product_name) OVER history
         OR sale_price <> lag(sale_price) OVER history OR unit_cost <> lag(unit_cost) OVER history
)
SELECT sku, (row_number() OVER history)::INT AS version, product_name, sale_price, unit_cost, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY sku ORDER BY batch_id NULLS FIRST)"""

SALES_MARGIN_AT_HISTORIC_COST = f"""
WITH {VALID_PRODUCT_LINES},
terms AS (SELECT * FROM product_lines QUALIFY batch_id = max(batch_id) OVER (PARTITION BY sku, submitted_at)),
sold AS (
    SELECT product_id, sku, qty, unit_price, sold_at, sale_price, unit_cost
    FROM product_sales JOIN products USING (product_id)
    WHERE qty IS NOT NULL AND unit_price IS NOT NULL AND sold_at IS NOT NULL
)
SELECT product_id, count(*) AS line_count, sum(qty * unit_price) AS total_revenue,
       sum(qty * coalesce(terms.unit_cost, sold.unit_cost)) AS total_cost,
       sum(qty * (coalesce(terms.sale_price, sold.sale_price) - unit_price)) AS total_discount,
       coalesce((total_revenue - total_cost)::DOUBLE / nullif(total_revenue, 0), 0) * 100 AS realised_margin_pct
FROM sold ASOF LEFT JOIN terms ON sold.sku = terms.sku AND sold.sold_at >= terms.submitted_at
GROUP BY product_id"""

REORDER_POINTS = """
WITH daily AS (
    SELECT product_id, make_timestamp(epoch_us(sold_at))::DATE - DATE '1970-01-01' AS day, sum(qty) AS qty
    FROM product_sales WHERE product_id IS NOT NULL AND sold_at IS NOT NULL AND qty > 0 GROUP BY ALL
),
waits AS (
    SELECT product_id, unnest((SELECT generate_series(min(day), greatest(min(day), max(day) - 13)) FROM daily)) AS start
    FROM daily GROUP BY product_id
),
demands AS (
    SELECT waits.product_id, coalesce(sum(qty), 0)::BIGINT AS demand
    FROM waits LEFT JOIN daily ON daily.product_id = waits.product_id AND day BETWEEN start AND start + 13
    GROUP BY waits.product_id, start
),
levels AS (
    SELECT product_id, list(demand ORDER BY demand)[(count(*) * 95 + 99) // 100] AS reorder_point
    FROM demands GROUP BY product_id
)
SELECT product_id, avg(demand) AS mean_demand, max(demand) AS peak_demand, reorder_point,
       count(*) FILTER (demand > reorder_point) AS short_windows,
       (reorder_point * unit_cost)::DECIMAL(38, 4) AS stock_cost
FROM demands JOIN levels USING (product_id) LEFT JOIN products USING (product_id)
GROUP BY product_id, reorder_point, unit_cost"""
