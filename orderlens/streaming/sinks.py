"""Streaming sinks with exactly-once micro-batch writes."""

import json
from bisect import bisect
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    count,
    left,
    lit,
    substring_index,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlens.functions.text import ColumnOrName
from orderlens.operators.repeats import (
    build_duplicate_bloom_filter,
    split_by_bloom_filter,
)
from orderlens.sources.tables import StoredTable
from orderlens.sources.warehouse import Warehouse

_MANIFEST_FILE = "_files.json"


def start_stream(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch``.

    The callback is responsible for writing to ``table``. With a trigger ``interval`` such as
    ``"5 minutes"``, the query runs until stopped. Otherwise it processes all available data and
    terminates. The checkpoint is stored in the table directory so both are moved or reset together.
    """
    table.create()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{table.folder.path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


class UpsertTable(StoredTable):
    """A copy-on-write table with one row per ``key``. Each batch rewrites only the affected files.

    Incoming rows are sorted by key, which clusters orders of similar age in the same file. Each
    batch directory contains the files the batch wrote and a manifest of all active files with
    their min and max keys. ``merge`` must reduce any set of rows to one row per key.

    Only rows with duplicate keys are merged. The remaining rows of an affected file are copied
    without a shuffle.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        key: ColumnOrName,
        merge: Callable[[DataFrame], DataFrame],
        rows_per_file: int = 500_000,
    ):
        storage_schema = StructType([*schema]).add("sort_key", "string")
        super().__init__(warehouse.spark, warehouse.path(name), storage_schema)
        # The key prefix sets the sort order; the hash distinguishes long keys with the same prefix.
        self.sort_key = concat(left(concat_ws(" ", key), lit(32)), F.hex(xxhash64(key)))
        self.merge = merge
        self.rows_per_file = rows_per_file

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it is already committed. Batch IDs must be consecutive from 0."""
        if self.folder.child(self._part(batch_id)).exists():
            return
        manifest = self._files(batch_id - 1)
        with self.draft(batch_df.withColumn("sort_key", self.sort_key)) as incoming_dir:
            incoming_df = self.read_folder(incoming_dir)
            candidate_files = self._in_range(incoming_df, manifest)
            with self._repeats(
                incoming_df.union(self._stored(candidate_files))
            ) as bloom_filter:
                affected_files, rewritten_df = self._rewritten(
                    incoming_df, candidate_files, self._crumbs(manifest), bloom_filter
                )
                retained_files = {
                    name: stats
                    for name, stats in manifest.items()
                    if name not in affected_files
                }
                self._publish_beside(retained_files, rewritten_df, batch_id)

    def read(self) -> DataFrame:
        """Read the current rows directly from the files in the latest manifest."""
        self._require_table()
        batch_ids = [
            int(name.removeprefix("batch-")) for name in self.folder.names("batch-")
        ]
        return self._rows_of(self._files(max(batch_ids, default=-1)))

    def changes(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the files a batch replaced and the rows of the files it added."""
        files_before = self._files(batch_id - 1).keys()
        files_after = self._files(batch_id).keys()
        return self._rows_of(files_before - files_after), self._rows_of(
            files_after - files_before
        )

    def _in_range(self, incoming_df: DataFrame, manifest: dict[str, list]) -> list[str]:
        """Return the files whose key range overlaps that of ``incoming_df``."""
        batch_min, batch_max = incoming_df.agg(
            F.min("sort_key"), F.max("sort_key")
        ).first()
        return [
            name
            for name, (file_min, file_max, _) in manifest.items()
            if batch_min is not None and file_min <= batch_max and batch_min <= file_max
        ]

    @contextmanager
    def _repeats(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield a temporarily materialized Bloom filter of the duplicate keys in ``df``."""
        bloom_filter = build_duplicate_bloom_filter(df, xxhash64("sort_key"))
        filter_table = StoredTable(self.spark, self.folder.path, bloom_filter.schema)
        with filter_table.draft(bloom_filter) as draft_dir:
            yield filter_table.read_folder(draft_dir)

    def _rewritten(
        self,
        incoming_df: DataFrame,
        candidate_files: list[str],
        small_files: set[str],
        bloom_filter: DataFrame,
    ) -> tuple[set[str], DataFrame]:
        """Return the files a batch replaces and the rows to write in their place."""

        def split_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
            return split_by_bloom_filter(df, xxhash64("sort_key"), bloom_filter)

        affected_files = set(small_files)
        if candidate_files:
            relative_path = substring_index("_metadata.file_path", "/", -2).alias(
                "name"
            )
            candidates_df, _ = split_duplicates(
                self._stored(candidate_files).select("sort_key", relative_path)
            )
            matched_df = candidates_df.join(
                split_duplicates(incoming_df)[0], "sort_key", "left_semi"
            )
            affected_files |= {
                row.name for row in matched_df.select("name").distinct().collect()
            }

        possible_duplicates_df, _ = split_duplicates(
            self._stored(affected_files).union(incoming_df)
        )
        _, unique_df = split_duplicates(self._stored(small_files).union(incoming_df))
        _, unchanged_df = split_duplicates(self._stored(affected_files - small_files))
        merged_df = self.merge(possible_duplicates_df.drop("sort_key")).withColumn(
            "sort_key", self.sort_key
        )
        return affected_files, unique_df.unionByName(merged_df).orderBy(
            "sort_key"
        ).union(unchanged_df)

    def _publish_beside(
        self, retained_files: dict[str, list], df: DataFrame, batch_id: int
    ) -> None:
        with self.draft(df, rows_per_file=self.rows_per_file) as draft_dir:
            rows_by_file = self.read_folder(draft_dir).groupBy("_metadata.file_name")
            file_stats = rows_by_file.agg(
                F.min("sort_key"), F.max("sort_key"), count("*")
            ).collect()
            added_files = {
                f"{self._part(batch_id)}/{name}": stats for name, *stats in file_stats
            }
            draft_dir.write_note(
                _MANIFEST_FILE, json.dumps(retained_files | added_files)
            )
            self._publish(self._part(batch_id), draft_dir)

    def _crumbs(self, manifest: dict[str, list]) -> set[str]:
        """Select the smallest files for compaction, up to half of ``rows_per_file`` in total."""
        files_by_size = sorted(
            (row_count, name) for name, (_, _, row_count) in manifest.items()
        )
        num_files = bisect(
            list(accumulate(row_count for row_count, _ in files_by_size)),
            self.rows_per_file // 2,
        )
        return {name for _, name in files_by_size[:num_files]}

    def _files(self, batch_id: int) -> dict[str, list]:
        if batch_id < 0:
            return {}
        return json.loads(
            self.folder.child(self._part(batch_id)).read_note(_MANIFEST_FILE)
        )

    def _stored(self, files: Collection[str]) -> DataFrame:
        return self._scan([f"{self.folder.path}/{name}" for name in files])

    def _rows_of(self, files: Collection[str]) -> DataFrame:
        return self._stored(files).drop("sort_key")

    @staticmethod
    def _part(batch_id: int) -> str:
        return f"batch-{batch_id:010d}"
