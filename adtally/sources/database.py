"""Read tables from a relational database over JDBC."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from adtally.sources.schemas import TableSpec


@dataclass(frozen=True)
class Database:
    """A JDBC source that uses ANSI SQL identifier quoting, such as PostgreSQL.

    `options` are Spark's JDBC options, for example `user` and `password`. Spark applies column pruning and
    predicate pushdown, so a job fetches only what it uses. Setting `numPartitions` in `options` overrides
    `connections`.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    fetch_size: int = 10_000

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read the full table, in parallel ranges of its split column if any. The outer ranges are unbounded."""
        reader = self._reader(spark).option("dbtable", _validated_table_name(spec))
        if spec.split_column is None:
            return reader.load()
        column = f'"{spec.split_column}"'
        bounds = self._query(
            spark,
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {_validated_table_name(spec)}",
        )
        lower_bound, upper_bound = bounds.select(
            F.col("low").cast("string"), F.col("high").cast("string")
        ).first()
        if lower_bound is None:
            return reader.load()
        return reader.options(
            partitionColumn=spec.split_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
        ).load()

    def preview(
        self,
        spark: SparkSession,
        spec: TableSpec,
        limit: int,
        run_ts: str | None = None,
    ) -> DataFrame:
        """Return at most `limit` rows, optionally filtered to one run.

        The limit is part of the query because Spark would not push it down.
        """
        where_clause = (
            ""
            if run_ts is None
            else """WHERE "run_ts" = '{}' """.format(run_ts.replace("'", "''"))
        )
        return self._query(
            spark,
            f"SELECT * FROM {_validated_table_name(spec)} {where_clause}FETCH FIRST {limit:d} ROWS ONLY",
        )

    def runs(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Return the table's distinct `run_ts` values.

        Sorting is left to Spark because the database's collation may not use code point order.
        """
        return self._query(
            spark, f'SELECT DISTINCT "run_ts" FROM {_validated_table_name(spec)}'
        )

    def _query(self, spark: SparkSession, query: str) -> DataFrame:
        return self._reader(spark).option("query", query).load()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {
            "url": self.url,
            "fetchsize": self.fetch_size,
            "numPartitions": self.connections,
            **self.options,
        }
        return spark.read.format("jdbc").options(**options)


def _validated_table_name(spec: TableSpec) -> str:
    """Validate and return the table name. It is interpolated into queries unescaped, so this prevents SQL injection."""
    if not re.fullmatch(r'((\w+|"[^"]+")\.)*(\w+|"[^"]+")', spec.name):
        raise ValueError(f"{spec.name!r} is no table name")
    return spec.name
