"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place loses the table if the job fails mid-write. Instead, every write goes to a new
folder under ``data/`` and is committed by renaming a manifest of the current folders into place under
``versions/``. Folders unaffected by a write keep their files.

A table supports one writer at a time. Writes never delete data, so a DataFrame remains a snapshot of the version
it was read from; :meth:`FolderTable.superseded_folders` lists the folders a retention policy may delete.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.sieve import KeyPrefilter, in_partitions
from skyledger.operators.skew import hint_shuffle_join
from skyledger.operators.upsert import merge
from skyledger.schema import require_columns
from skyledger.session import (
    materialize,
    setting,
    get_shuffle_partitions,
    writing_folders,
)
from skyledger.sources import files
from skyledger.sources.layouts import TableLayout

# Rows are shuffled by folder before a write only if that reduces the file count by about this factor.
_FILES_SAVED_BY_SHUFFLE = 4
# New keys are appended as separate folders until a partition has this many, then it is compacted into one.
MAX_FOLDERS_PER_PARTITION = 8
_VERSION_NAME = "{:010d}.json"


class _VersionManifest(NamedTuple):
    """The contents of a manifest file under ``versions/``. Each folder name ends in ``part=<number>``."""

    number: int
    partitions_per_folder: int
    folders: list[str]
    notes: dict

    def parts_of(self, partitions: Collection[int]) -> set[int]:
        return {partition // self.partitions_per_folder for partition in partitions}

    def folders_of(self, partitions: Collection[int]) -> list[str]:
        parts = self.parts_of(partitions)
        return [
            folder for folder in self.folders if _parse_part_number(folder) in parts
        ]


def _parse_part_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _creates_too_many_files(
    file_count: int, task_count: int, folder_count: int
) -> bool:
    """Return whether a write creates far more files than it would with rows clustered by folder."""
    return file_count > _FILES_SAVED_BY_SHUFFLE * (task_count + folder_count)


class FolderTable:
    """A versioned Parquet table stored under ``path``. It is empty until the first write.

    ``partitions_per_folder`` lets a small table store several days in one folder to avoid small
    files. It is fixed by the first write. Methods that take a ``batch`` evaluate it more than once, so
    cache it if it is expensive to compute.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        partitions_per_folder: int = 1,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self._unwritten = _VersionManifest(0, partitions_per_folder, [], {})
        self._last_seen = 0
        self._own_writes = files.FolderAllocator(spark, f"{self.path}/data")

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        self._last_seen = files.find_last_sequence_number(
            self.spark, f"{self.path}/versions", _VERSION_NAME, self._last_seen
        )
        return self._last_seen

    def notes(self) -> dict:
        """Return the commit metadata stored in the current manifest."""
        return self._state().notes

    def partitions(self) -> list[int]:
        """List the partitions that may contain rows."""
        manifest = self._state()
        per_folder = manifest.partitions_per_folder
        return sorted(
            {
                _parse_part_number(folder) * per_folder + offset
                for folder in manifest.folders
                for offset in range(per_folder)
            }
        )

    def superseded_folders(self) -> list[str]:
        """List the data folders that the current version does not reference."""
        write_ids = files.names_in(self.spark, f"{self.path}/data")
        all_folders = {
            folder
            for write_id in write_ids
            for folder in self._folders_in(f"data/{write_id}")
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(all_folders - set(self._state().folders))
        ]

    def discard_own_superseded(self) -> None:
        """Delete superseded folders written by this instance. Versions that reference them become unreadable."""
        self._own_writes.remove_all_but(
            {f"{self.path}/{folder}" for folder in self._state().folders}
        )

    def read(
        self, partitions: Collection[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table, optionally restricted to ``partitions`` or as of an earlier ``version``."""
        manifest = self._state(version)
        return (
            self._scan(manifest.folders)
            if partitions is None
            else self._rows_of(manifest, partitions)
        )

    def sieve(self, batch: DataFrame) -> KeyPrefilter:
        """Build a prefilter for the partitions and existing rows that ``batch`` may affect."""
        return KeyPrefilter(self._typed(batch), self.layout.keys, self.layout.partition)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        manifest = self._state()
        self._publish(manifest, self._write(self._filed(manifest, df, regroup=True)))

    def load(self, df: DataFrame) -> None:
        """Like :meth:`replace`, but optimized for a DataFrame that comes directly from a scan.

        Historical data is usually already in time order. A pass over the partition column checks this,
        and if so the data is copied without a shuffle, unless that would leave most cores idle.
        """
        manifest = self._state()
        task_parts = (
            self._filed(manifest, df, regroup=False)
            .select(F.spark_partition_id().alias("task"), "part")
            .distinct()
        )
        with writing_folders(df.sparkSession):
            counts = task_parts.selectExpr(
                "count(*)", "approx_count_distinct(task)", "approx_count_distinct(part)"
            ).first()
        regroup = (
            _creates_too_many_files(*counts)
            or 2 * counts[1] <= self.spark.sparkContext.defaultParallelism
        )
        self._publish(manifest, self._write(self._filed(manifest, df, regroup)))

    def update(
        self,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        notes: dict | None = None,
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows. A partition may end up empty."""
        if partitions:
            manifest = self._state()
            affected_folders = manifest.folders_of(partitions)
            colocated_rows = self._scan(
                affected_folders if manifest.partitions_per_folder > 1 else []
            )
            unchanged_rows = colocated_rows.filter(
                ~in_partitions(self.layout.partition, partitions)
            )
            self._rewrite(
                manifest,
                partitions,
                affected_folders,
                transform(self._rows_of(manifest, partitions)),
                unchanged_rows,
                notes,
            )

    def overwrite(self, partitions: Collection[int], df: DataFrame) -> None:
        """Overwrite the given partitions with the rows of ``df`` that belong to them."""
        self.update(
            partitions,
            lambda _: df.filter(in_partitions(self.layout.partition, partitions)),
        )

    def fold(
        self,
        batch: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: dict | None = None,
    ) -> list[int]:
        """Apply ``merge_fn(existing_rows, batch)``, which must operate per key, and return the affected partitions.

        Only folders that contain a batch key or need compaction are rewritten. Their other rows are copied without a
        shuffle.
        """
        manifest = self._state()
        prefilter = self.sieve(batch)
        if prefilter.partitions:
            stale_folders = self._outdated(
                manifest.folders_of(prefilter.partitions), prefilter, batch
            )
            existing_rows = self._scan(stale_folders)
            changed_rows = merge_fn(prefilter.candidates(existing_rows), batch)
            self._rewrite(
                manifest,
                prefilter.partitions,
                stale_folders,
                changed_rows,
                prefilter.others(existing_rows),
                notes,
            )
        return prefilter.partitions

    def upsert(
        self, batch: DataFrame, order: str | None = None, notes: dict | None = None
    ) -> list[int]:
        """Upsert rows by key and return the affected partitions. Duplicate keys are applied in ``order`` sequence."""
        merge_fn = partial(
            merge,
            keys=self.layout.keys,
            insert_only=self.layout.insert_only,
            order=order,
        )
        return self.fold(batch, merge_fn, notes)

    def exchange(
        self, old_rows: DataFrame, new_rows: DataFrame, notes: dict | None = None
    ) -> None:
        """Replace the stored ``old_rows`` with ``new_rows``. Rows present in both do not trigger a write."""
        signed_rows = (
            self._typed(old_rows)
            .withColumn("_sign", F.lit(-1))
            .union(self._typed(new_rows).withColumn("_sign", F.lit(1)))
        )
        net_changes = signed_rows.groupBy(*self.layout.schema.names).agg(
            F.sum("_sign").alias("_sign")
        )

        def apply_changes(existing_rows: DataFrame, changes: DataFrame) -> DataFrame:
            unchanged_rows = existing_rows.join(
                hint_shuffle_join(changes), list(self.layout.keys), "left_anti"
            )
            return unchanged_rows.unionByName(changes.filter("_sign > 0").drop("_sign"))

        self.fold(materialize(net_changes.filter("_sign != 0")), apply_changes, notes)

    def append_new(self, batch: DataFrame) -> int:
        """Append one row per key not yet in the table, without rewriting any files. Return the input row count."""
        manifest = self._state()
        prefilter = self.sieve(batch)
        if not prefilter.partitions:
            return 0
        keys = list(self.layout.keys)
        new_rows = batch.dropDuplicates(keys)
        if affected_folders := manifest.folders_of(prefilter.partitions):
            new_rows = new_rows.join(
                prefilter.candidates(self._scan(affected_folders)), keys, "left_anti"
            )
        if new_folders := self._write(
            self._filed(
                manifest, new_rows, self._would_scatter(manifest, prefilter.partitions)
            )
        ):
            self._publish(manifest, manifest.folders + new_folders)
        return prefilter.batch_rows

    def compact(self, target_file_bytes: int) -> None:
        """Compact partitions into files of about ``target_file_bytes`` where that reduces their file count."""
        manifest = self._state()
        file_counts = Counter()
        sizes = Counter()
        for folder in manifest.folders:
            count, size = files.get_disk_usage(self.spark, f"{self.path}/{folder}")
            file_counts[_parse_part_number(folder)] += count
            sizes[_parse_part_number(folder)] += size
        target_counts = {
            part: math.ceil(size / target_file_bytes) for part, size in sizes.items()
        }
        target_counts = {
            part: count
            for part, count in target_counts.items()
            if count < file_counts[part]
        }
        if fragmented_folders := [
            folder
            for folder in manifest.folders
            if _parse_part_number(folder) in target_counts
        ]:
            if (
                self.spark.read.parquet(f"{self.path}/{fragmented_folders[0]}").columns
                != self.layout.schema.names
            ):
                raise ValueError(
                    f"{self.path} has other columns than its layout, and would lose values"
                )
            # Safe to broadcast: at most one row per partition.
            compaction_plan = F.broadcast(
                self.spark.createDataFrame(
                    list(target_counts.items()), "part bigint, _files bigint"
                )
            )
            with_part = self._filed(
                manifest, self._scan(fragmented_folders), regroup=False
            ).join(compaction_plan, "part")
            task_count = max(
                get_shuffle_partitions(self.spark),
                sum(sizes[part] for part in target_counts) // target_file_bytes,
            )
            repartitioned = with_part.repartition(
                task_count, "part", F.pmod(F.xxhash64(*self.layout.keys), "_files")
            ).drop("_files")
            self._publish(
                manifest,
                [
                    *set(manifest.folders).difference(fragmented_folders),
                    *self._write(repartitioned),
                ],
            )

    def note(self, notes: dict) -> None:
        """Record ``notes`` in a metadata-only commit."""
        manifest = self._state()
        self._publish(manifest, manifest.folders, notes)

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{_VERSION_NAME.format(version)}"

    def _state(self, version: int | None = None) -> _VersionManifest:
        resolved_version = self.version() if version is None else version
        if resolved_version == 0:
            return self._unwritten
        return _VersionManifest(
            **json.loads(
                files.read_text(self.spark, self._version_file(resolved_version))
            )
        )

    def _publish(
        self, base: _VersionManifest, folders: list[str], notes: dict | None = None
    ) -> None:
        """Commit the version after ``base``. Raise if another writer has already committed it."""
        manifest = _VersionManifest(
            base.number + 1,
            base.partitions_per_folder,
            sorted(folders),
            notes or base.notes,
        )
        files.publish_text(
            self.spark,
            self._version_file(manifest.number),
            json.dumps(manifest._asdict()),
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = self.layout.schema
        if not folders:
            null_columns = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            )
            return self.spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _rows_of(
        self, manifest: _VersionManifest, partitions: Collection[int]
    ) -> DataFrame:
        return self._scan(manifest.folders_of(partitions)).filter(
            in_partitions(self.layout.partition, partitions)
        )

    def _outdated(
        self, folders: list[str], prefilter: KeyPrefilter, batch: DataFrame
    ) -> list[str]:
        """Return the folders to rewrite: those where a key scan matches ``batch``, or whose part has too many folders."""
        if not folders:
            return []
        keys = list(self.layout.keys)
        folder_counts = Counter(map(_parse_part_number, folders))
        source_folder = F.regexp_extract("_file", r"(data/\w+/part=[^/]+)/[^/]+$", 1)
        candidates = prefilter.candidates(
            self._scan(folders).select(
                *keys, F.col("_metadata.file_path").alias("_file")
            )
        )
        matches = candidates.join(
            hint_shuffle_join(batch.select(*keys).distinct()), keys, "left_semi"
        )
        matched_folders = {
            row[0] for row in matches.select(source_folder).distinct().collect()
        }
        return [
            folder
            for folder in folders
            if folder in matched_folders
            or folder_counts[_parse_part_number(folder)] >= MAX_FOLDERS_PER_PARTITION
        ]

    def _rewrite(
        self,
        manifest: _VersionManifest,
        partitions: Collection[int],
        stale_folders: list[str],
        changed_rows: DataFrame,
        unchanged_rows: DataFrame,
        notes: dict | None,
    ) -> None:
        """Replace ``stale_folders`` with their ``unchanged_rows`` plus the ``changed_rows`` of ``partitions``."""
        new_rows = self._filed(
            manifest, changed_rows, self._would_scatter(manifest, partitions)
        )
        new_folders = self._write(
            self._filed(manifest, unchanged_rows, regroup=False).unionByName(new_rows)
        )
        self._publish(
            manifest,
            [*set(manifest.folders).difference(stale_folders), *new_folders],
            notes,
        )

    def _would_scatter(
        self, manifest: _VersionManifest, partitions: Collection[int]
    ) -> bool:
        """Return whether too many files would result if every task wrote to the folders of all ``partitions``."""
        task_count = get_shuffle_partitions(self.spark)
        folder_count = len(manifest.parts_of(partitions))
        return _creates_too_many_files(
            task_count * folder_count, task_count, folder_count
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        require_columns(df.columns, self.layout.schema.names, f"a write to {self.path}")
        return df.to(self.layout.schema)

    def _filed(
        self, manifest: _VersionManifest, df: DataFrame, regroup: bool
    ) -> DataFrame:
        """Conform ``df`` to the table schema and add the ``part`` column, rebalancing on it if ``regroup`` is set."""
        part = F.expr(
            f"floor(({self.layout.partition}) / {manifest.partitions_per_folder})"
        )
        with_part = self._typed(df).withColumn("part", part)
        # Rebalancing coalesces small partitions into one task and splits large ones across many.
        return with_part.hint("rebalance", "part") if regroup else with_part

    def _write(self, df: DataFrame) -> list[str]:
        spark = df.sparkSession
        write_path = f"data/{self._own_writes.new_name()}"
        # Opening a file per day takes longer than writing a small one, so even small writes benefit from many tasks.
        with writing_folders(spark), setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
        ):
            df.write.partitionBy("part").parquet(f"{self.path}/{write_path}")
        return self._folders_in(write_path)

    def _folders_in(self, write_path: str) -> list[str]:
        names = files.names_in(self.spark, f"{self.path}/{write_path}")
        return [f"{write_path}/{name}" for name in names if name.startswith("part=")]
