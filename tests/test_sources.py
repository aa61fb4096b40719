import csv
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally.errors import ConcurrentChange, JobError, MissingInput, UnsafeOverwrite
from adtally.sources.files import Location
from adtally.sources.ledger import ADDED, NEWEST, Ledger
from adtally.sources.marts import SNAPSHOTS_WRITTEN, materialize_mart, snapshot_tables
from adtally.sources.partitions import by_run, get_affected_partitions
from adtally.sources.schemas import AD_FACTS, SALES
from adtally.sources.scratch import pin, get_checkpoint_dir, short_lived_pins
from adtally.sources.tables import scan_table
from adtally.sources.warehouse import (
    Append,
    CreateIfNotExists,
    Replace,
    ReplacePartitions,
    Warehouse,
)
from tests.support import assert_rows, assert_same, collect_rows, table


def read_csv_rows(directory):
    [part_file] = Path(directory).glob("part-*")
    with part_file.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInput, match="product_sales"):
        scan_table(spark, str(tmp_path), SALES)


class TestPins:
    def test_pin_writes_to_checkpoint_dir(self, spark):
        files = pin(spark.range(3)).inputFiles()
        assert files and all(
            urlparse(get_checkpoint_dir(spark)).path in file for file in files
        )

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_checkpoint_dir(self, master):
        session = mock.Mock(
            conf={},
            sparkContext=mock.Mock(master=master, getCheckpointDir=lambda: None),
        )
        with pytest.raises(JobError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(session)

    def test_deletes_only_checkpoints_created_inside_context(self, spark):
        outer_df = pin(spark.range(3))
        with short_lived_pins():
            files = pin(outer_df).inputFiles()
        assert files and not any(Path(urlparse(file).path).exists() for file in files)
        assert outer_df.count() == 3


class TestWarehouse:
    def test_tables_and_metadata_persist_across_instances(self, spark, warehouse):
        warehouse.publish(Replace("numbers", spark.range(3)), notes={"seen": [1, 2]})
        reopened = Warehouse(spark, warehouse.root)
        reopened.publish(Append("numbers", spark.range(2)))
        assert (reopened.note("seen"), warehouse.read("numbers").count()) == ([1, 2], 5)
        with pytest.raises(MissingInput):
            warehouse.read("letters")

    def test_failed_write_publishes_nothing(self, spark, warehouse):
        warehouse.publish(Replace("first", spark.range(1)), notes={"step": 1})
        failing_df = spark.range(5).select(
            F.raise_error(F.lit("lost")).cast("long").alias("id")
        )
        with pytest.raises(PySparkException):
            warehouse.publish(
                Replace("first", spark.range(9)),
                Replace("second", failing_df),
                notes={"step": 2},
            )
        assert (
            warehouse.tables(),
            warehouse.read("first").count(),
            warehouse.note("step"),
        ) == (["first"], 1, 1)

    def test_replacing_table_from_itself_does_not_affect_existing_readers(
        self, spark, warehouse
    ):
        warehouse.publish(Replace("numbers", spark.range(4)))
        original_df = warehouse.read("numbers")
        warehouse.publish(Replace("numbers", original_df.filter("id > 1")))
        assert (original_df.count(), warehouse.read("numbers").count()) == (4, 2)

    def test_concurrent_change_is_not_overwritten(self, spark, warehouse):
        warehouse.publish(Replace("numbers", spark.range(4)))
        stale_df = warehouse.read("numbers")
        Warehouse(spark, warehouse.root).publish(Append("numbers", spark.range(4, 6)))
        with pytest.raises(ConcurrentChange):
            warehouse.publish(Replace("numbers", stale_df.filter("id > 0")))
        warehouse.publish(
            Replace("numbers", warehouse.read("numbers").filter("id > 0"))
        )
        assert spark.table("warehouse.numbers").count() == 5

    def test_catalog_stays_in_sync_across_write_modes(self, spark, warehouse):
        counts = []
        for write_mode in (
            CreateIfNotExists,
            Append,
            Append,
            CreateIfNotExists,
            Replace,
            Replace,
        ):
            warehouse.publish(write_mode("numbers", spark.range(2)))
            counts.append(spark.table("warehouse.numbers").count())
        assert counts == [0, 2, 4, 4, 2, 2]

    def test_replaces_catalog_entries_with_missing_files(
        self, spark, warehouse, tmp_path
    ):
        def populate_warehouse(target, num_rows):
            target.publish(
                Replace("single", spark.range(num_rows)),
                Replace("several", spark.range(num_rows)),
            )
            target.publish(Append("several", spark.range(num_rows)))

        old_location = Location(spark, str(tmp_path)).temporary_child("former")
        populate_warehouse(Warehouse(spark, old_location.uri), 1)
        old_location.discard()
        populate_warehouse(warehouse, 2)
        assert [
            spark.table(f"warehouse.{name}").count() for name in ("single", "several")
        ] == [2, 4]

    def test_replaces_only_affected_partitions(self, spark, warehouse):
        runs = ["", "19/03/2025 17:40", "19-03-2025 17-40", "日本" * 200, "2025-01-06"]
        ads_df = table(spark, AD_FACTS, "run_ts ad_id", *[(run, 1) for run in runs])
        warehouse.publish(ReplacePartitions("ads", ads_df, by_run()))
        partitions_to_clear = get_affected_partitions(
            ads_df.filter("run_ts = ''"), by_run()
        )
        updates_df = table(spark, AD_FACTS, "run_ts ad_id", (runs[1], 2))
        warehouse.publish(
            ReplacePartitions("ads", updates_df, by_run(), partitions_to_clear)
        )
        assert_rows(
            warehouse.read("ads"),
            "run_ts ad_id",
            [(runs[1], 2), *[(run, 1) for run in runs[2:]]],
        )
        assert_same(spark.table("warehouse.ads"), warehouse.read("ads"))

    def test_run_partitions_preserve_arbitrary_run_ids_and_support_appends(
        self, spark, warehouse
    ):
        runs = [
            None,
            "",
            " ",
            "19/03/2025 17:40",
            "a+b%20*{}",
            "é",
            "日本" * 200,
            "2025-01-06",
            "007",
        ]
        ads_df = table(spark, AD_FACTS, "run_ts", *[(run,) for run in runs])
        for initial_df in (ads_df.limit(0), ads_df.filter("run_ts IS NULL"), ads_df):
            warehouse.publish(Replace("ads", initial_df, by_run=True))
            warehouse.publish(Append("ads", ads_df))
            assert_same(warehouse.read("ads"), initial_df.union(ads_df))
            assert_same(spark.table("warehouse.ads"), initial_df.union(ads_df))

    def test_does_not_overwrite_externally_created_table(self, spark, output):
        spark.sql("CREATE SCHEMA IF NOT EXISTS theirs")
        spark.range(3).write.saveAsTable("theirs.numbers")
        for write_mode in (Replace, Append):
            with pytest.raises(UnsafeOverwrite, match="theirs.numbers"):
                Warehouse(spark, output, "theirs").publish(
                    write_mode("numbers", spark.range(1))
                )
        assert spark.table("theirs.numbers").count() == 3

    def test_ledger_reads_are_consistent_across_compaction(self, spark, warehouse):
        ledger = Ledger(
            "scores", {"total": ADDED, "id": None, "note": NEWEST}, fold_every=3
        )
        entry_counts = []
        for batch in range(1, 5):
            entries_df = spark.range(2).selectExpr(
                "id", "1L AS total", f"nullif({batch}, 2) AS note"
            )
            write, metadata = ledger.add(warehouse, entries_df)
            warehouse.publish(write, notes=metadata)
            assert_rows(
                ledger.read(warehouse),
                None,
                [(batch, n, None if batch == 2 else batch) for n in (0, 1)],
            )
            entry_counts.append(warehouse.read(ledger.entries).count())
        assert entry_counts == [2, 4, 2, 4]

    def test_retired_folders_are_unreferenced_by_retained_releases(
        self, spark, warehouse
    ):
        warehouse.publish(
            Replace("steady", spark.range(1)), Replace("busy", spark.range(1))
        )
        original_file = warehouse.read("busy").inputFiles()[0]
        for _ in range(2):
            warehouse.publish(Replace("busy", spark.range(1)))
        [unreferenced_dir] = warehouse.retired_folders(keep_releases=2)
        assert urlparse(unreferenced_dir).path in original_file

    def test_mart_supports_schema_changes(self, spark, warehouse):
        materialize_mart(warehouse, "example", spark.range(3))
        materialize_mart(
            warehouse, "example", spark.range(1).select(F.lit("a").alias("letter"))
        )
        assert collect_rows(spark.table("mart.example"), "letter") == [("a",)]

    def test_empty_table_keeps_previous_snapshot(self, spark, warehouse, caplog):
        snapshot_tables(warehouse, {"a": spark.range(3), "b": spark.range(3)})
        assert snapshot_tables(
            warehouse, {"a": spark.range(0), "b": spark.range(1), "c": spark.range(0)}
        ) == ["b"]
        assert {name: warehouse.read(name).count() for name in warehouse.tables()} == {
            "snapshot_a": 3,
            "snapshot_b": 1,
        }
        assert warehouse.note(SNAPSHOTS_WRITTEN) == ["b"]
        assert "a has no rows" in caplog.text
