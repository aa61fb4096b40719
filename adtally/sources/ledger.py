"""A merge-on-read table for small updates spread across the whole key range.

Merging such updates on write would rewrite every file. Instead they are appended as entries, and a view aggregates
the entries by key at read time. Periodic compaction reduces them to one row per key to keep reads cheap.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.sources.catalog import replace_view
from adtally.sources.warehouse import Append, Replace, Warehouse

# SQL aggregate templates for merging a column's values; `{}` is the placeholder for the column name.
ADDED = "sum({})"
GREATEST = "max({})"
NEWEST = "max_by({}, entry_no)"


@dataclass(frozen=True)
class Ledger:
    name: str
    # Maps each column, in order, to its aggregate template, or to None for a key column.
    columns: Mapping[str, str | None]
    fold_every: int = 32

    @property
    def entries(self) -> str:
        """The name of the table backing the view."""
        return f"{self.name}_entries"

    def add(
        self, warehouse: Warehouse, df: DataFrame
    ) -> tuple[Append | Replace, dict[str, int]]:
        """Return the write operation and metadata that add `df` to the ledger.

        `df` must have at most one row per key. Publish the write and the metadata together.
        """
        entry_no = warehouse.note(self.entries, 0) + 1
        new_entries_df = df.select(*self.columns, F.lit(entry_no).alias("entry_no"))
        if entry_no % self.fold_every or not warehouse.has(self.entries):
            return Append(self.entries, new_entries_df), {self.entries: entry_no}
        compacted_df = self.combine(warehouse.read(self.entries).union(new_entries_df))
        return Replace(
            self.entries, compacted_df.withColumn("entry_no", F.lit(entry_no))
        ), {self.entries: entry_no}

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current state of the table."""
        return self.combine(warehouse.read(self.entries))

    def combine(self, entries_df: DataFrame) -> DataFrame:
        """Aggregate the entries into one row per key."""
        return (
            entries_df.groupBy(*self._keys())
            .agg(*map(F.expr, self._aggregates().values()))
            .select(*self.columns)
        )

    def register(self, warehouse: Warehouse) -> None:
        """Register the aggregated view in the catalog. The entries table must already be registered."""
        select_list = ", ".join(
            self._aggregates().get(name, name) for name in self.columns
        )
        query = f"SELECT {select_list} FROM {warehouse.catalog_name(self.entries)} GROUP BY {', '.join(self._keys())}"
        replace_view(warehouse.spark, warehouse.catalog_name(self.name), query)

    def _keys(self) -> list[str]:
        return [name for name, template in self.columns.items() if template is None]

    def _aggregates(self) -> dict[str, str]:
        return {
            name: f"{template.format(name)} AS {name}"
            for name, template in self.columns.items()
            if template
        }
