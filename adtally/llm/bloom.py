"""Bloom filters made of SQL functions, which let most rows of a wide table bypass a shuffle.

A filter is a table of 4 KB bitmap pages. A key picks one page and three cells in it, so probing is a single
broadcast join on the page number. A filter never exceeds `max_bytes`. With too many keys for that size it lets
more rows through by mistake, which costs time and never changes a result.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.sources.scratch import pin

MAX_FILTER_BYTES = 256 * 2**20

_PAGE_INDEX_BITS = 15
_BITS_PER_PAGE = 2**_PAGE_INDEX_BITS
_NUM_HASHES = 3
# With three probes, about one in two hundred absent keys then passes.
_BITS_PER_KEY = 16


@dataclass(frozen=True)
class BloomFilter:
    pages: DataFrame
    page_count: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        key: Column,
        at_least: int = 1,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> "BloomFilter":
        """A filter that passes every key that `at_least` rows have. Null is a key like any other.

        Cells count their hits, as in a counting Bloom filter, and become a set bit if there are enough.
        The rows are counted first, so they should be cheap to read.
        """
        wanted = math.ceil(rows.count() * _BITS_PER_KEY / _BITS_PER_PAGE)
        page_count = max(1, min(wanted, max_bytes * 8 // _BITS_PER_PAGE))
        hits = rows.select(
            _page_index(key, page_count).alias("page"),
            F.explode(F.array(*_bit_positions(key))).alias("cell"),
        )
        marked = hits.groupBy("page", "cell").count().filter(F.col("count") >= at_least)
        # Aggregating before this shuffle would make every task send a whole filter, most of it zeros.
        pages = (
            marked.repartition("page")
            .groupBy("page")
            .agg(F.bitmap_construct_agg("cell").alias("bitmap"))
        )
        return cls(pin(pages), page_count)

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """The rows whose `key` may be in the filter, and those whose key is not. Neither is shuffled."""
        is_set = [
            _has_bit(self.pages.bitmap, cell) for cell in _bit_positions(rows[key])
        ]
        passes = reduce(
            and_, is_set, self.pages.page == _page_index(rows[key], self.page_count)
        )
        pages = F.broadcast(self.pages)
        return rows.join(pages, passes, "left_semi"), rows.join(
            pages, passes, "left_anti"
        )


def bloom_anti_join(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """An anti join on `doc_id` that shuffles little more than the documents that it removes.

    The shuffled rows are sorted, so that a task that is run again passes them on in the same order.
    """
    ids = unwanted.select(
        unwanted.doc_id.cast(docs.schema["doc_id"].dataType).alias("doc_id")
    )
    suspects, cleared = BloomFilter.build(ids, ids.doc_id).split(docs, "doc_id")
    wanted = suspects.alias("docs").join(
        ids.alias("ids"), F.expr("docs.doc_id = ids.doc_id"), "left_anti"
    )
    return cleared.union(wanted.sortWithinPartitions("doc_id"))


def _page_index(key: Column, page_count: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("page")), page_count)


def _bit_positions(key: Column) -> list[Column]:
    return [
        F.shiftrightunsigned(F.xxhash64(key), probe * _PAGE_INDEX_BITS + 1)
        % _BITS_PER_PAGE
        for probe in range(_NUM_HASHES)
    ]


def _has_bit(bitmap: Column, cell: Column) -> Column:
    byte = F.substring(bitmap, (F.shiftright(cell, 3) + 1).cast("int"), 1)
    return (
        F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (cell % 8).cast("int")) == 1
    )
