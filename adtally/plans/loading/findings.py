"""Data quality reports that locate constraint violations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.constraints import (
    find_null_violations,
    find_rule_violations,
    find_orphan_keys,
    none_negative,
    find_duplicate_keys,
)
from adtally.operators.prepare import union_all
from adtally.sources.schemas import AD_FACTS, TABLES, TableSpec

_LINE_KEYS = ["batch_id", "line_no"]
# Control and format characters, and variation selectors.
_INVISIBLE_CHARS_PATTERN = r"[\p{Cc}\p{Cf}\uFE00-\uFE0F]"


def find_null_values(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per null in a required column of a batch line."""
    flags = find_null_violations(lines, spec.required).select(
        *_LINE_KEYS, *[F.isnull(c).alias(c) for c in spec.required]
    )
    nulls = flags.unpivot(
        _LINE_KEYS, list(spec.required), "column_name", "is_null"
    ).filter("is_null")
    return nulls.select(
        F.lit(spec.name).alias("table_name"), *_LINE_KEYS, "column_name"
    )


def find_negative_values(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per batch line and column that violates a non-negative constraint."""
    violations = find_rule_violations(lines, none_negative(spec.non_negative))
    values = violations.unpivot(
        [*_LINE_KEYS, spec.natural_key],
        list(spec.non_negative),
        "column_name",
        "bad_value",
    )
    return values.filter("bad_value < 0")


def key_repeats(ads: DataFrame, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate ad ids within a run and duplicate natural keys (name or SKU) within a batch."""
    duplicates = find_duplicate_keys(ads, ["run_ts", "ad_id"]).withColumn(
        "table_name", F.lit(AD_FACTS.name)
    )
    for table, lines in batches.items():
        keyed = lines.withColumnRenamed(TABLES[table].natural_key, "natural_key")
        batch_duplicates = find_duplicate_keys(
            keyed, ["batch_id", "natural_key"]
        ).withColumn("table_name", F.lit(table))
        duplicates = duplicates.unionByName(batch_duplicates, allowMissingColumns=True)
    return duplicates.select(
        "table_name", "run_ts", "ad_id", "batch_id", "natural_key", "row_count"
    )


def summarize_missing_parents(
    orphans: Mapping[tuple[str, str], DataFrame],
) -> DataFrame:
    """Count the orphaned rows that reference each missing parent id, per (table, column)."""
    references = union_all(
        df.select(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.col(key).alias("missing_id"),
        )
        for (table, key), df in orphans.items()
    )
    return references.groupBy(references.columns).agg(F.count("*").alias("row_count"))


def find_sku_near_matches(
    tables: Mapping[str, DataFrame], products: DataFrame
) -> DataFrame:
    """Find SKUs that match the catalogue only after normalizing case, surrounding whitespace and Unicode form.

    An ad with such a SKU gets no cost of goods, and a batch line with one creates a duplicate product. If several
    products match, `candidate_count` reports how many and the one with the smallest id is suggested.
    """
    # The collation equates Unicode forms but also ignores invisible characters, so those are compared separately.
    normalized = F.lower(F.regexp_replace("sku", r"(?U)\A\s+|\s+\z", ""))
    visible = F.collate(
        F.regexp_replace(normalized, _INVISIBLE_CHARS_PATTERN, "?"), "UNICODE"
    ).alias("visible")
    invisible = F.array_join(
        F.regexp_extract_all(normalized, F.lit(rf"{_INVISIBLE_CHARS_PATTERN}|\?"), 0),
        "",
    ).alias("invisible")
    candidates = products.groupBy(visible, invisible).agg(
        F.min("product_id").alias("product_id"),
        F.min_by("sku", "product_id").alias("catalogue_sku"),
        F.count("*").alias("candidate_count"),
    )
    unmatched_skus = union_all(
        find_orphan_keys(df, products, "sku").select(
            F.lit(name).alias("table_name"), "*", visible, invisible
        )
        for name, df in tables.items()
    )
    return unmatched_skus.join(candidates, ["visible", "invisible"]).drop(
        "visible", "invisible"
    )
