"""DuckDB reference queries for the extract and refresh jobs. Tests run them on the source tables to verify the jobs."""

from adtally.functions.numbers import AMOUNT_TYPE
from adtally.plans.refresh.jobs import SOURCE_TABLES
from adtally.sources.schemas import TABLES, TEXT

_CONTROL_TOTAL_BY_TYPE = {
    AMOUNT_TYPE: "coalesce(sum({}), 0)",
    TEXT: "coalesce(sum(length({})), 0)",
}

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_count,
           {_CONTROL_TOTAL_BY_TYPE.get(data_type, "NULL").format(column)}::DECIMAL(38, 4) AS control_total
    FROM {table}"""
    for table in SOURCE_TABLES
    for position, (column, data_type) in enumerate(
        TABLES[table].columns.items(), start=1
    )
)

PREVIEW_SIZES = """
SELECT unnest(['none', '0', '1000']) AS limit_setting, unnest([n, n, least(n, 1000)]) AS row_count,
       14 AS column_count
FROM (SELECT count(*) AS n FROM adset_simulation)"""

PUBLISHED_REPORTS = """
SELECT 'snap_ads_kpis' AS report, count(*) AS row_count,
       coalesce(sum(conversions::DECIMAL(38, 4) * aov), 0)::DOUBLE AS total_revenue
FROM ad_simulation WHERE run_ts = (SELECT max(run_ts) FROM ad_simulation)
UNION ALL
SELECT 'kpi_adset_by_id', count(DISTINCT (campaign_id, adset_name)), coalesce(sum(revenue), 0)::DOUBLE
FROM adset_simulation
UNION ALL
SELECT 'kpi_adset_by_name', count(DISTINCT (campaign_name, adset_name)), coalesce(sum(revenue), 0)::DOUBLE
FROM adset_simulation JOIN campaigns USING (campaign_id)
UNION ALL
SELECT 'product_report', count(DISTINCT product_id), coalesce(sum(qty * unit_price), 0)::DOUBLE
FROM product_sales WHERE product_id IS NOT NULL"""
