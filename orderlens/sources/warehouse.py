"""Warehouse tables stored under a single root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens import schemas
from orderlens.sources.scratch import new_scratch_path
from orderlens.sources.tables import AppendTable, Check, SnapshotTable


class Warehouse:
    """A collection of tables named ``namespace.table`` and stored at ``root/namespace/table``.

    A namespace is created with its first table. ``production_from`` is the path of existing
    Parquet data to serve as the production table until a job publishes a newer version.
    """

    def __init__(
        self, spark: SparkSession, root: str, production_from: str | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.production_from = production_from

    @classmethod
    def scratch(
        cls, spark: SparkSession, production_from: str | None = None
    ) -> Warehouse:
        """Create a scratch warehouse under the checkpoint directory for an isolated run."""
        return cls(spark, new_scratch_path(spark, "warehouse"), production_from)

    @property
    def landing(self) -> AppendTable:
        """Imported exports, with the 15 order columns as strings."""
        return self.loads("staging.landing_orders", schemas.LANDING_SCHEMA)

    @property
    def staging(self) -> AppendTable:
        """Full history of loaded rows, as raw strings with a load timestamp."""
        return self.loads("staging.raw_orders", schemas.STAGING_SCHEMA)

    @property
    def bad_lines(self) -> AppendTable:
        """Quarantined export lines that could not be parsed as order records."""
        return self.loads("quarantine.bad_lines", schemas.BAD_LINES_SCHEMA)

    @property
    def production(self) -> SnapshotTable:
        """Cleaned, typed orders used for reporting."""
        path = self.path("production.clean_orders")
        return SnapshotTable(
            self.spark, path, schemas.PRODUCTION_SCHEMA, self.production_from
        )

    def path(self, name: str) -> str:
        """Return the storage path for a ``namespace.table`` name."""
        return f"{self.root}/{name.replace('.', '/')}"

    def loads(self, name: str, schema: StructType) -> AppendTable:
        """Return the append table with the given name."""
        return AppendTable(self.spark, self.path(name), schema)

    def snapshots(self, name: str, schema: StructType) -> SnapshotTable:
        """Return the snapshot table with the given name."""
        return SnapshotTable(self.spark, self.path(name), schema)

    def save(self, name: str, df: DataFrame, check: Check | None = None) -> DataFrame:
        """Replace a table's data and schema with those of ``df`` and return the stored rows."""
        return self.snapshots(name, df.schema).replace(df, check)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table written by :meth:`save`."""
        location = self.snapshots(name, StructType()).location()
        return self.spark.read.parquet(location, recursiveFileLookup=True)

    def register_production(self, view_name: str = "production.clean_orders") -> None:
        """Register the current production version as a catalog view for SQL and dashboard tools.

        The namespace is created if it does not exist. Replacing the view is a single catalog
        operation, so readers see either the old version or the new one.
        """
        namespace = view_name.rpartition(".")[0]
        location = self.production.location().replace("`", "``")
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        query = f"SELECT {', '.join(schemas.PRODUCTION_SCHEMA.names)} FROM parquet.`{location}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
