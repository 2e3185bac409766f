"""Parquet tables with atomic writes.

Every write follows the write-audit-publish pattern: data is written to a hidden draft directory,
read back and validated by the job's check, then published with a single rename. Published
directories are never modified or deleted, which gives readers snapshot isolation from concurrent
writes. The file system must support atomic directory renames, as Spark's streaming checkpoints
also assume.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from orderlens.errors import TableError
from orderlens.schemas import require_schema
from orderlens.sources.folders import Folder, create_file_stream_reader

# Audit callback that receives the written data and raises to abort the publish.
Check = Callable[[DataFrame], None]


class StoredTable:
    """A table stored as published subdirectories that share a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def create(self) -> None:
        """Create an empty table and its namespace if they do not exist."""
        self.folder.create()

    @contextmanager
    def draft(
        self,
        df: DataFrame,
        split_by: str | None = None,
        rows_per_file: int | None = None,
    ) -> Iterator[Folder]:
        """Write the declared columns of ``df`` to a hidden temporary directory and yield it.

        ``split_by`` is an optional extra column to partition the output by. The draft, or one of
        its partitions, can be published in place of a DataFrame without rewriting the data.
        """
        schema_cols = [f"`{name}`" for name in self.schema.names]
        partition_cols = [split_by] if split_by else []
        require_schema(df.selectExpr(*schema_cols), self.schema, self.folder.path)
        with self.folder.child("_drafts").private_child() as draft_dir:
            writer = df.selectExpr(*schema_cols, *partition_cols).write
            if rows_per_file:
                writer = writer.option("maxRecordsPerFile", rows_per_file)
            writer.parquet(
                draft_dir.path, partitionBy=partition_cols, compression="zstd"
            )
            if split_by and not draft_dir.names(f"{split_by}="):
                self._scan([]).write.parquet(draft_dir.path, mode="append")
            yield draft_dir

    def read_folder(self, folder: Folder) -> DataFrame:
        """Read ``folder`` recursively with the table schema, returning no rows if it is missing."""
        return self._scan([folder.path] if folder.exists() else [])

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        empty_df = self.spark.range(0).select(lit(None).cast(self.schema).alias("row"))
        return empty_df.select("row.*")

    def _require_table(self) -> None:
        if not self.folder.exists():
            raise TableError(f"there is no table at {self.folder.path}")

    def _publish(
        self, dir_name: str, source: DataFrame | Folder, check: Check | None = None
    ) -> DataFrame:
        if isinstance(source, DataFrame):
            with self.draft(source) as draft_dir:
                return self._publish(dir_name, draft_dir, check)
        if not source.exists():
            self._scan([]).write.parquet(source.path)
        if check is not None:
            check(self._scan([source.path]))
        target_dir = self.folder.child(dir_name)
        if not source.rename_to(target_dir):
            raise TableError(f"another writer published {target_dir.path} first")
        return self._scan([target_dir.path])


class SnapshotTable(StoredTable):
    """A versioned table where each write publishes a new, numbered full snapshot.

    ``initial`` is the path of existing Parquet data to serve until the first replacement. It is
    read in place and never modified, which avoids a copy when migrating a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        initial: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.initial = initial

    def versions(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        return [
            int(name.removeprefix("version-")) for name in self.folder.names("version-")
        ]

    def version(self) -> int:
        """Return the current version number, or 0 before the first replacement."""
        return max(self.versions(), default=0)

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been published."""
        return self.folder.child(self._part(version)).exists()

    def location(self, version: int | None = None) -> str:
        """Return the Parquet path of ``version`` (default: current) for direct file access."""
        version = self.version() if version is None else version
        if version or self.has(version):
            return f"{self.folder.path}/{self._part(version)}"
        if self.initial is None:
            raise TableError(f"nothing has been published at {self.folder.path}")
        return self.initial

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``version`` (default: current) using the schema it was written with."""
        version = self.version() if version is None else version
        if not (version or self.initial or self.has(version)):
            self._require_table()
            return self._scan([])
        is_published = self.initial is None or version > 0
        return self.spark.read.parquet(
            self.location(version), recursiveFileLookup=is_published
        )

    def replace(
        self,
        source: DataFrame | Folder,
        check: Check | None = None,
        based_on: int | None = None,
    ) -> DataFrame:
        """Publish the declared columns of ``source`` as the next version and read it back.

        For data derived from this table, ``based_on`` must be the version that was read. This
        provides optimistic concurrency control: if that version has since been replaced, the
        write is rejected to prevent a lost update.
        """
        base_version = self.version() if based_on is None else based_on
        if self.has(base_version + 1):
            raise TableError(
                f"another writer replaced version {base_version} of {self.folder.path}"
            )
        return self._publish(self._part(base_version + 1), source, check)

    def replace_flagged(
        self, df: DataFrame, flag_col: str, check: Check, based_on: int
    ) -> DataFrame:
        """Like :meth:`replace`, but include ``flag_col`` in the input to ``check`` and the result.

        The flag is a low-cardinality partition column and is not stored in the data files.
        """
        reader = self.spark.read.schema(StructType([*self.schema, df.schema[flag_col]]))
        with self.draft(df, split_by=flag_col) as draft_dir:
            self.replace(
                draft_dir, lambda _: check(reader.parquet(draft_dir.path)), based_on
            )
        return reader.parquet(self.location(based_on + 1))

    def write_once(
        self, df: DataFrame, check: Check | None = None, version: int = 1
    ) -> DataFrame:
        """Publish a single version, failing if the table already has one. Intended for backups."""
        if self.initial is not None or self.versions():
            raise TableError(
                f"{self.folder.path} exists already and is not overwritten"
            )
        return self._publish(self._part(version), df, check)

    @staticmethod
    def _part(version: int) -> str:
        return f"version-{version:010d}"


class AppendTable(StoredTable):
    """A table with atomic, idempotent appends, each identified by a load ID."""

    def has(self, load_id: str) -> bool:
        """Return whether the load has been appended."""
        return self.folder.child(self._part(load_id)).exists()

    def append(
        self, load_id: str, source: DataFrame | Folder, check: Check | None = None
    ) -> DataFrame:
        """Append the declared columns of ``source`` if the load is new; return the stored load."""
        if self.has(load_id):
            return self.read(load_id)
        return self._publish(self._part(load_id), source, check)

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read one load or, by default, all published loads that have not been dropped."""
        self._require_table()
        dropped_dirs = set(self.folder.child("_dropped").names("load-"))
        if load_id is None:
            load_dirs = (
                set(self.folder.names("load-")) - dropped_dirs if dropped_dirs else [""]
            )
        elif self.has(load_id) and self._part(load_id) not in dropped_dirs:
            load_dirs = [self._part(load_id)]
        else:
            raise TableError(f"there is no load {load_id} in {self.folder.path}")
        return self._scan([f"{self.folder.path}/{load_dir}" for load_dir in load_dirs])

    def drop(self, load_id: str) -> None:
        """Soft-delete a load so that :meth:`read` excludes it. Its ID cannot be reused.

        A tombstone is created under ``_dropped``. As with replaced versions, the data files remain
        available to active readers until the retention policy removes them.
        """
        self.folder.child("_dropped").child(self._part(load_id)).create()

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of existing and future loads."""
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            self.schema
        )
        return reader.parquet(self.folder.path)

    @staticmethod
    def _part(load_id: str) -> str:
        return f"load-{quote(load_id, safe='')}"
