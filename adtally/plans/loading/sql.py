"""DuckDB reference SQL for the loads and checks, using the declared table names. Tests compare job output to it."""

from adtally.sources.schemas import ADSET_MEASURES

VALID_PRODUCT_LINES = """
product_verdicts AS (
    SELECT batch_id, count(*) AS line_count,
           CASE WHEN least(count(sku), count(product_name), count(sale_price), count(unit_cost)) < count(*)
                THEN 'null_value'
                WHEN least(min(sale_price), min(unit_cost)) < 0 THEN 'negative_price'
                WHEN count(DISTINCT sku) < count(*) THEN 'repeated_key' ELSE 'applied' END AS status
    FROM product_batches GROUP BY batch_id
),
product_lines AS (SELECT * FROM product_batches JOIN product_verdicts USING (batch_id) WHERE status = 'applied')"""

_VALID_CAMPAIGN_LINES = """
campaign_verdicts AS (
    SELECT batch_id, count(*) AS line_count,
           CASE WHEN least(count(campaign_name), count(budget)) < count(*) THEN 'null_value'
                WHEN count(DISTINCT campaign_name) < count(*) THEN 'repeated_key' ELSE 'applied' END AS status
    FROM campaign_batches GROUP BY batch_id
),
campaign_lines AS (
    SELECT * FROM campaign_batches JOIN campaign_verdicts USING (batch_id) WHERE status = 'applied'
)"""

_LOAD_LOG_TEMPLATE = """
SELECT '{entity}s' AS table_name, batch_id, line_count, status,
       count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS updated
FROM {entity}_verdicts LEFT JOIN (
    SELECT batch_id,
           batch_id = min(batch_id) OVER (PARTITION BY {key}) AND {key} NOT IN (SELECT {key} FROM {entity}s)
               AS is_new
    FROM {entity}_lines
) USING (batch_id)
GROUP BY batch_id, line_count, status"""

LOAD_LOG = f"""
WITH {VALID_PRODUCT_LINES}, {_VALID_CAMPAIGN_LINES}
{_LOAD_LOG_TEMPLATE.format(entity="campaign", key="campaign_name")}
UNION ALL
{_LOAD_LOG_TEMPLATE.format(entity="product", key="sku")}"""

UPSERTED_CAMPAIGNS = f"""
WITH {_VALID_CAMPAIGN_LINES},
changes AS (
    SELECT campaign_name, arg_max(budget, batch_id) AS budget, arg_min(submitted_at, batch_id) AS created_at,
           min([batch_id, line_no]) AS first_line
    FROM campaign_lines GROUP BY campaign_name
)
SELECT campaign_id, campaign_name, coalesce(changes.budget, known.budget) AS budget, known.created_at
FROM campaigns known LEFT JOIN changes USING (campaign_name)
UNION ALL
SELECT (SELECT greatest(max(campaign_id), 0) FROM campaigns) + row_number() OVER (ORDER BY first_line),
       campaign_name, budget, created_at
FROM changes ANTI JOIN campaigns USING (campaign_name)"""

UPSERTED_PRODUCTS = f"""
WITH {VALID_PRODUCT_LINES},
changes AS (
    SELECT sku, arg_max(product_name, batch_id) AS product_name, arg_max(sale_price, batch_id) AS sale_price,
           arg_max(unit_cost, batch_id) AS unit_cost, arg_min(submitted_at, batch_id) AS created_at,
           min([batch_id, line_no]) AS first_line
    FROM product_lines GROUP BY sku
)
SELECT product_id, sku, coalesce(changes.product_name, known.product_name) AS product_name,
       coalesce(changes.sale_price, known.sale_price) AS sale_price,
       coalesce(changes.unit_cost, known.unit_cost) AS unit_cost, known.created_at
FROM products known LEFT JOIN changes USING (sku)
UNION ALL
SELECT (SELECT greatest(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY first_line),
       sku, product_name, sale_price, unit_cost, created_at
FROM changes ANTI JOIN products USING (sku)"""

_FEED_OBJECTS = """
feed AS (
    SELECT *, CASE WHEN json_valid(measures) THEN CASE WHEN json_type(measures) = 'OBJECT' THEN measures END END
              AS object
    FROM adset_feed
)"""
_STRICT_NUMBER = r"""
nullif(regexp_extract(object ->> '{0}', '^ *(-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?) *$', 1), '')"""
_AMOUNT = f"TRY_CAST({_STRICT_NUMBER} AS DECIMAL(18, 4))"
_LENIENT_NUMBER = r"""nullif(regexp_extract(object ->> '{0}', '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')"""
_LENIENT_AMOUNT = f"coalesce(TRY_CAST({_LENIENT_NUMBER} AS DECIMAL(18, 4)), 0) AS {{0}}"
_LENIENT_COUNT = f"""
CASE WHEN TRY_CAST({_LENIENT_NUMBER} AS DECIMAL(18, 4)) IS NULL THEN 0
     ELSE trunc(TRY_CAST({_LENIENT_NUMBER} AS DECIMAL(38, 20)))::BIGINT END AS {{0}}"""
_STRICT_AMOUNT = (
    f"CASE WHEN json_exists(object, '{{0}}') THEN {_AMOUNT} ELSE 0 END AS {{0}}"
)

LENIENT_MEASURES = f"""
WITH {_FEED_OBJECTS}
SELECT record_id, {", ".join(map(_LENIENT_AMOUNT.format, ["budget", "revenue", "margin"]))},
       {", ".join(map(_LENIENT_COUNT.format, ["clicks", "conversions"]))}
FROM feed"""

VALIDATED_RECORDS = f"""
{_FEED_OBJECTS},
parsed AS (SELECT DISTINCT *, {", ".join(map(_STRICT_AMOUNT.format, ADSET_MEASURES))} FROM feed),
judged AS (
    SELECT *, CASE WHEN (run_ts || campaign_id || adset_name || product_id || sku || measures) IS NULL
                   THEN 'null_value'
                   WHEN object IS NULL THEN 'malformed'
                   WHEN list_count([{", ".join(ADSET_MEASURES)}]) < 8 THEN 'bad_measure'
                   WHEN campaign_id NOT IN (SELECT campaign_id FROM campaigns) THEN 'unknown_campaign'
                   WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
                   ELSE 'loaded' END AS status
    FROM parsed
)"""

FACTS_AFTER_FEED = f"""
WITH {VALIDATED_RECORDS}
SELECT * FROM adset_simulation
UNION ALL
SELECT run_ts, campaign_id, adset_name, product_id, sku, {", ".join(ADSET_MEASURES)}, sent_at
FROM judged WHERE status = 'loaded'"""

FACTS_AFTER_DELETIONS = """
SELECT * FROM adset_simulation
WHERE campaign_id NOT IN (SELECT campaign_id FROM campaigns SEMI JOIN delete_requests USING (campaign_id))
  AND product_id NOT IN (SELECT product_id FROM products SEMI JOIN delete_requests USING (product_id))"""

NULL_VALUES = """
SELECT * EXCLUDE (is_null) FROM (
    SELECT 'campaign_batches' AS table_name, batch_id, line_no,
           unnest(['campaign_name', 'budget']) AS column_name,
           unnest([campaign_name IS NULL, budget IS NULL]) AS is_null
    FROM campaign_batches
    UNION ALL
    SELECT 'product_batches', batch_id, line_no, unnest(['sku', 'product_name', 'sale_price', 'unit_cost']),
           unnest([sku IS NULL, product_name IS NULL, sale_price IS NULL, unit_cost IS NULL])
    FROM product_batches
) WHERE is_null"""

DUPLICATE_KEYS = """
SELECT * FROM (
    SELECT 'ad_simulation' AS table_name, run_ts, ad_id, NULL::BIGINT AS batch_id, NULL::VARCHAR AS natural_key,
           count(*) AS row_count
    FROM ad_simulation WHERE run_ts IS NOT NULL AND ad_id IS NOT NULL GROUP BY run_ts, ad_id
    UNION ALL
    SELECT 'campaign_batches', NULL, NULL, batch_id, campaign_name, count(campaign_name)
    FROM campaign_batches GROUP BY batch_id, campaign_name
    UNION ALL
    SELECT 'product_batches', NULL, NULL, batch_id, sku, count(sku) FROM product_batches GROUP BY batch_id, sku
) WHERE row_count > 1"""

NEGATIVE_PRICES = """
SELECT batch_id, line_no, sku, 'sale_price' AS column_name, sale_price AS bad_value
FROM product_batches WHERE sale_price < 0
UNION ALL
SELECT batch_id, line_no, sku, 'unit_cost', unit_cost FROM product_batches WHERE unit_cost < 0"""

_MISSING_PARENTS_TEMPLATE = """
SELECT '{0}' AS table_name, '{1}_id' AS column_name, {1}_id AS missing_id, count(*) AS row_count
FROM {0} ANTI JOIN {1}s USING ({1}_id) WHERE {1}_id IS NOT NULL GROUP BY {1}_id"""

MISSING_PARENTS = f"""
{_MISSING_PARENTS_TEMPLATE.format("adset_simulation", "campaign")} UNION ALL {_MISSING_PARENTS_TEMPLATE.format("adset_simulation", "product")}
UNION ALL {_MISSING_PARENTS_TEMPLATE.format("ad_simulation", "campaign")} UNION ALL {_MISSING_PARENTS_TEMPLATE.format("product_sales", "product")}"""

DUPLICATE_AD_ROWS = """
SELECT * FROM ad_simulation WHERE run_ts IS NOT NULL AND ad_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY run_ts, ad_id) > 1"""

_NORMALIZED_SKU_TEMPLATE = (
    r"lower(nfc_normalize(regexp_replace({}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')))"
)

SKU_NEAR_MISSES = f"""
WITH used AS (
    SELECT 'ad_simulation' AS table_name, sku, count(*) AS row_count FROM ad_simulation GROUP BY sku
    UNION ALL
    SELECT 'product_batches', sku, count(*) FROM product_batches GROUP BY sku
)
SELECT table_name, used.sku, row_count, min(product_id) AS product_id,
       arg_min(products.sku, product_id) AS catalogue_sku, count(*) AS candidate_count
FROM used JOIN products ON {_NORMALIZED_SKU_TEMPLATE.format("used.sku")} = {_NORMALIZED_SKU_TEMPLATE.format("products.sku")}
WHERE used.sku NOT IN (SELECT sku FROM products) GROUP BY ALL"""

_DELETION_IMPACT_TEMPLATE = """
SELECT '{0}_id' AS column_name, {0}_id AS deleted_id, coalesce(sum(facts.budget), 0) AS total_budget,
       coalesce(sum(revenue), 0) AS total_revenue, count(revenue) AS fact_count
FROM {0}s SEMI JOIN delete_requests USING ({0}_id) LEFT JOIN adset_simulation facts USING ({0}_id) GROUP BY {0}_id"""

DELETION_IMPACT = f"{_DELETION_IMPACT_TEMPLATE.format('campaign')} UNION ALL {_DELETION_IMPACT_TEMPLATE.format('product')}"

INITIAL_LOAD_SUMMARY = """
WITH judged_campaigns AS (
    SELECT *, CASE WHEN campaign_id > min(campaign_id) OVER (PARTITION BY campaign_name) THEN 'repeated_key'
                   ELSE 'loaded' END AS status
    FROM campaigns
),
judged_products AS (
    SELECT *, least(sale_price, unit_cost) < 0 AS is_negative,
           CASE WHEN is_negative THEN 'negative_price'
                WHEN product_id > min(product_id) OVER (PARTITION BY sku, is_negative) THEN 'repeated_key'
                ELSE 'loaded' END AS status
    FROM products
),
facts AS (
    SELECT *, CASE WHEN campaign_id NOT IN (SELECT campaign_id FROM judged_campaigns WHERE status = 'loaded')
                   THEN 'unknown_campaign'
                   WHEN product_id NOT IN (SELECT product_id FROM judged_products WHERE status = 'loaded')
                   THEN 'unknown_product' ELSE 'loaded' END AS status
    FROM adset_simulation
)
SELECT table_name, run_ts, status, count(*) AS row_count, sum(budget) AS control_total
FROM (
    SELECT 'campaigns' AS table_name, NULL::VARCHAR AS run_ts, status, budget FROM judged_campaigns
    UNION ALL SELECT 'products', NULL, status, sale_price FROM judged_products
    UNION ALL SELECT 'adset_simulation', run_ts, status, budget FROM facts
    UNION ALL SELECT 'v_adset_sim_last', run_ts, status, budget FROM facts
              WHERE status = 'loaded' QUALIFY run_ts = max(run_ts) OVER ()
)
GROUP BY ALL"""
