"""Versioned Parquet tables with atomic partition-level updates.

Overwriting a Parquet directory deletes it first, so an interrupted job loses data. Instead, each
version writes a new directory and then publishes a manifest of the directories in the table.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.operators.joins import filter_by_matching_keys
from paysieve.sources.folder import Folder
from paysieve.sources.parquet import build_partitioned_writer
from paysieve.sources.scratch import materialize

# The partition for rows whose partition value is null.
DEFAULT_PARTITION = "none"
# Tiered compaction: once a partition has this many directories at one level, they are merged into
# one at the next level. This keeps write amplification low over the table's lifetime.
MAX_FOLDERS_PER_PART = 16
# A version's files may be deleted, even mid-read, once this many newer versions are published.
RETAINED_VERSIONS = 3

_PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class WriteResult:
    """The rows written by one version, and the partitions they belong to."""

    rows: DataFrame
    parts: list[str]


class VersionedTable:
    """A single-writer table with sequential versions starting at 0.

    ``part`` is a partition expression with short, low-cardinality values, such as a day number.
    Partitions are the unit of reads and overwrites; a large one is still written by many tasks.

    Files written by this instance are deleted once they are superseded. Files from earlier runs
    are not; ``unused_folders`` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        part: Column | None = None,
    ):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._part = F.coalesce(F.lit(part).cast("string"), F.lit(DEFAULT_PARTITION))
        self._versions = Folder(spark, f"{path}/versions")
        self._data = Folder(spark, f"{path}/data")
        self._written: dict[str, set[str]] = {}

    def latest(self) -> int:
        """Return the latest committed version, or -1, which represents the empty table."""
        return self._versions.highest_number()

    def parts(self, version: int | None = None) -> list[str]:
        """Return the non-empty partitions of ``version`` (default: latest)."""
        return list(self._listing(version)["folders"])

    def parts_hit_by(self, rows: DataFrame, version: int | None = None) -> list[str]:
        """Return the existing partitions of ``version`` that any of ``rows`` map to."""
        existing_parts = set(self.parts(version))
        incoming_parts = (
            rows.select(self._part).distinct().collect() if existing_parts else []
        )
        return [part for (part,) in incoming_parts if part in existing_parts]

    def read(
        self, version: int | None = None, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read ``version`` (default: latest), optionally pruned to the partitions in ``parts``."""
        folders = self._listing(version)["folders"]
        return self._scan(
            folders if parts is None else {p: folders.get(p, []) for p in parts}
        )

    def commit(
        self, version: int, rows: DataFrame, replacing: Iterable[str] = ()
    ) -> WriteResult:
        """Build ``version`` on the previous one: drop the ``replacing`` partitions, add ``rows``.

        Commits are idempotent: nothing is written if the version already exists.
        """
        if not self._versions.exists(str(version)):
            folders = self._listing(version - 1)["folders"]
            for part in replacing:
                folders.pop(part, None)
            added = self._write(rows, version)
            folders |= {
                part: folders.get(part, []) + names for part, names in added.items()
            }
            manifest = json.dumps(
                {"folders": self._compacted(folders, version), "added": added}
            )
            self._versions.publish_text(str(version), manifest)
            self._discard_superseded(version)
        added = self._listing(version)["added"]
        return WriteResult(self._scan(added), list(added))

    def commit_unseen(self, version: int, rows: DataFrame) -> WriteResult:
        """Deduplicate ``rows`` and commit those not in the previous version. Assumes no nulls."""
        deduped_df = materialize(rows.distinct()) if version else rows.distinct()
        existing_df = self.read(version - 1, self.parts_hit_by(deduped_df, version - 1))
        matched_df = filter_by_matching_keys(existing_df, deduped_df, rows.columns)
        return self.commit(
            version, deduped_df.join(matched_df, rows.columns, "left_anti")
        )

    def unused_folders(self) -> list[str]:
        """List the directories no retained version references, for a retention job to delete.

        Call this only when no writer is running: an in-progress version has no manifest yet.
        """
        referenced = self._needed(self.latest())
        return [
            f"{self._data.path}/{write_id}/{part_dir}"
            for write_id in self._data.names()
            for part_dir in self._part_folders(write_id)
            if f"{write_id}/{part_dir}" not in referenced
        ]

    def _compacted(self, folders: _PartitionFolders, version: int) -> _PartitionFolders:
        for level in count():
            at_level = {
                p: [name for name in folders[p] if name.count("+") == level]
                for p in folders
            }
            to_compact = {
                p: names
                for p, names in at_level.items()
                if len(names) >= MAX_FOLDERS_PER_PART
            }
            if not to_compact:
                return folders
            merged = self._write(
                self._condensed(self._scan(to_compact)), version, level + 1
            )
            for part, names in to_compact.items():
                folders[part] = [
                    n for n in folders[part] if n not in names
                ] + merged.get(part, [])

    def _condensed(self, rows: DataFrame) -> DataFrame:
        return rows

    def _needed(self, version: int) -> set[str]:
        retained_versions = range(version - RETAINED_VERSIONS + 1, version + 1)
        manifests = [
            self._listing(v) for v in retained_versions if self._versions.exists(str(v))
        ]
        return {
            name
            for m in manifests
            for folders in m.values()
            for name in chain(*folders.values())
        }

    def _discard_superseded(self, version: int) -> None:
        self._versions.discard(str(version - RETAINED_VERSIONS))
        referenced = self._needed(version)
        for write_id, names in list(self._written.items()):
            for name in names - referenced:
                self._data.discard(name)
            names &= referenced
            if not names:
                self._data.discard(write_id)
                del self._written[write_id]

    def _listing(self, version: int | None) -> dict[str, _PartitionFolders]:
        version = self.latest() if version is None else version
        if version < 0:
            return {"folders": {}, "added": {}}
        return json.loads(self._versions.read_text(str(version)))

    def _scan(self, folders: _PartitionFolders) -> DataFrame:
        paths = [
            f"{self.path}/data/{name}" for names in folders.values() for name in names
        ]
        df = self._spark.read.schema(self._schema).parquet(*paths)
        # limit(0) tells the optimizer that the table is empty, so it can eliminate joins with it.
        return df if paths else df.limit(0)

    def _write(
        self, rows: DataFrame, version: int, level: int = 0
    ) -> _PartitionFolders:
        """Write ``rows`` to a new directory whose name has one ``+`` per compaction level."""
        write_id = self._data.new_name(f"{version}{'+' * level}")
        output_df = rows.select(*self._schema.names, self._part.alias("part"))
        build_partitioned_writer(output_df, ["part"]).parquet(
            f"{self.path}/data/{write_id}"
        )
        folders = {
            p.removeprefix("part="): [f"{write_id}/{p}"]
            for p in self._part_folders(write_id)
        }
        self._written[write_id] = set(chain(*folders.values()))
        return folders

    def _part_folders(self, write_id: str) -> list[str]:
        names = Folder(self._spark, f"{self.path}/data/{write_id}").names()
        return [name for name in names if name.startswith("part=")]


class ChangelogTable(VersionedTable):
    """A versioned table of distinct rows, where each version changes only a few of them.

    A version writes only its inserts, with a ``sign`` of 1, and its deletes, with -1.
    These cancel out on read or compaction, so write cost is proportional to the change.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part: Column | None = None
    ):
        super().__init__(spark, path, f"{schema}, sign BIGINT", part)
        self._columns = self._schema.names[:-1]

    def current(self) -> DataFrame:
        """Return a snapshot of the table at the latest version."""
        return self._condensed(self.read()).drop("sign")

    def concerned_by(
        self,
        incoming_df: DataFrame,
        join_keys: Sequence[str],
        version: int,
        parts: Iterable[str] | None = None,
    ) -> DataFrame:
        """Return the rows of ``version`` that match ``incoming_df`` on ``join_keys``."""
        existing_df = self.read(version, parts)
        df = self._condensed(
            filter_by_matching_keys(existing_df, incoming_df, join_keys)
        ).drop("sign")
        return materialize(df) if existing_df.inputFiles() else df

    def change(
        self, version: int, before_df: DataFrame, after_df: DataFrame
    ) -> WriteResult:
        """Commit ``version``, replacing the existing rows ``before_df`` with ``after_df``."""
        deletes_df, inserts_df = (
            df.select(*self._columns, F.lit(sign).alias("sign"))
            for df, sign in ((before_df, -1), (after_df, 1))
        )
        return self.commit(version, self._condensed(deletes_df.union(inserts_df)))

    def _condensed(self, rows: DataFrame) -> DataFrame:
        # Rows written by a plain VersionedTable have no sign and are treated as inserts.
        net_sign = F.sum(F.coalesce("sign", F.lit(1))).alias("sign")
        return rows.groupBy(self._columns).agg(net_sign).filter("sign <> 0")
