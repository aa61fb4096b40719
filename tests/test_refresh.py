import uuid
from pathlib import Path

import pytest

from adtally.errors import MissingInput
from adtally.plans.adsets.jobs import adset_latest_run
from adtally.plans.products.jobs import product_report
from adtally.plans.refresh import sql, stages
from adtally.sources.database import Database
from adtally.sources.schemas import (
    AD_FACTS,
    ADSET_FACTS,
    ADSETS,
    PRODUCTS,
    SALES,
    SUPPLIERS,
)
from adtally.sources.tables import scan_table
from tests.support import (
    table,
    write_table,
)


class TestDatabase:
    @pytest.fixture
    def database(self, spark):
        """Return an embedded in-memory database using the Derby library bundled with Spark."""
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return Database(
            f"jdbc:derby:memory:shop{uuid.uuid4().hex};create=true", connections=3
        )

    def test_empty_and_missing_tables(self, spark, database):
        table(spark, ADSETS, "").write.jdbc(database.url, ADSETS.name)
        assert scan_table(spark, database, ADSETS).count() == 0
        with pytest.raises(MissingInput, match="products"):
            scan_table(spark, database, PRODUCTS)

    def test_repr_omits_credentials(self):
        # Dummy password for testing only.
        assert "sesame" not in repr(
            Database("jdbc:example://shop?password=sesame", {"password": "sesame"})
        )


class TestFullRefresh:

    @pytest.mark.parametrize("stage", [stages.run_snapshot, stages.run_reports])
    def test_stage_raises_on_missing_inputs(self, warehouse, stage):
        with pytest.raises(MissingInput):
            stage(warehouse)
