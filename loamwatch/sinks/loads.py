"""Track the active files of an append-only table whose date partitions may be rewritten.

Appends go to ``event_date=<date>/load=<load>``. A rewrite, such as a compaction or a correction,
writes a partition to a new directory under ``_rewritten``, then commits a versioned manifest of
the loads it supersedes. Readers use the latest manifest, so rewrites are atomic and do not
interfere with concurrent reads or appends, and a superseded load stays superseded if replayed.

This module never deletes data. :meth:`Loads.unused` lists the directories eligible for cleanup.
"""

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loamwatch.schemas import DATE_PARTITION_COLUMN
from loamwatch.workspace import find, make_folder, write_text_atomically, read_text

_REWRITE_DIR = "_rewritten"
# Spark's directory name for a null partition value.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Rewrite(TypedDict):
    folder: str
    loads: list[str]


def date_folder(day: date | None) -> str:
    """Return the partition directory name for ``day``."""
    return f"{DATE_PARTITION_COLUMN}={day or _NULL_DATE_PARTITION}"


def is_rewritten(spark: SparkSession, path: str) -> bool:
    """Return whether the table has a manifest and must therefore be read through :class:`Loads`."""
    return bool(_list_manifests(spark, path))


def get_load_partitions(spark: SparkSession, path: str, load_id: str) -> set[str]:
    """Return every date partition the load was written to, including those since rewritten."""
    load_dir = f"load={load_id}"
    rewrites = _read_latest_manifest(spark, path)[1]
    partitions = {
        folder.split("/")[-2] for folder in find(spark, f"{path}/*/{load_dir}")
    }
    return partitions | {
        name for name, rewrite in rewrites.items() if load_dir in rewrite["loads"]
    }


@dataclass(frozen=True)
class Loads:
    """Point-in-time snapshot of a table: the loads in the listed partitions, and all rewrites."""

    spark: SparkSession
    path: str
    appended: dict[str, list[str]]
    rewrites: dict[str, _Rewrite]
    records: int

    @classmethod
    def of(
        cls, spark: SparkSession, path: str, dates: Collection[date] | None = None
    ) -> "Loads":
        """Build a snapshot by listing all partitions, or only those for ``dates``."""
        patterns = ["*"] if dates is None else [date_folder(day) for day in dates]
        appended = {}
        for pattern in patterns:
            for folder in find(spark, f"{path}/{pattern}/load=*"):
                *_, partition, load = folder.split("/")
                appended.setdefault(partition, []).append(load)
        appended.pop(_REWRITE_DIR, None)
        manifest_count, rewrites = _read_latest_manifest(spark, path)
        for partition in rewrites if dates is None else rewrites.keys() & patterns:
            appended.setdefault(partition, [])
        return cls(spark, path, appended, rewrites, manifest_count)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read a non-empty snapshot, including the date partition column and ``_file`` metadata."""
        rewrite_dirs = [
            f"{self.rewrites[name]['folder']}/{name}"
            for name in self._days(rewritten=True)
        ]
        append_dirs = self._days(rewritten=False) + self._loads(in_use=True)
        scans = [
            self.spark.read.options(basePath=base_path)
            .load([f"{base_path}/{subdir}" for subdir in subdirs], "parquet", schema)
            .withColumn("_file", F.struct("_metadata.file_path", "_metadata.file_size"))
            .drop("load")
            for base_path, subdirs in (
                (self.path, append_dirs),
                (self._home, rewrite_dirs),
            )
            if subdirs
        ]
        return reduce(DataFrame.unionByName, scans)

    def new_folder(self) -> str:
        """Return a unique output path for a rewrite. Readers ignore it until it is published."""
        return f"{self._home}/load={uuid.uuid4().hex}"

    def publish(self, folder: str, dates: list[date | None]) -> None:
        """Commit a manifest in which ``folder`` supersedes this snapshot's data for ``dates``.

        Fails if another rewrite has been published since the snapshot was taken.
        """
        rewrites = dict(self.rewrites)
        for partition in map(date_folder, dates):
            make_folder(self.spark, f"{folder}/{partition}")
            loads = sorted(
                self._covered(partition).union(self.appended.get(partition, ()))
            )
            rewrites[partition] = {"folder": folder.rpartition("/")[2], "loads": loads}
        write_text_atomically(
            self.spark, f"{self._home}/record_{self.records:09}", json.dumps(rewrites)
        )

    def unused(self) -> list[str]:
        """Return the superseded load and rewrite directories that no new reader will open."""
        stale_rewrites = {
            f"{rewrite['folder']}/{partition}"
            for manifest_path in _list_manifests(self.spark, self.path)[: self.records]
            for partition, rewrite in json.loads(
                read_text(self.spark, manifest_path)
            ).items()
            if rewrite["folder"] != self.rewrites[partition]["folder"]
        }
        stale_loads = [f"{self.path}/{subdir}" for subdir in self._loads(in_use=False)]
        return stale_loads + [
            f"{self._home}/{subdir}" for subdir in sorted(stale_rewrites)
        ]

    @property
    def _home(self) -> str:
        return f"{self.path}/{_REWRITE_DIR}"

    def _covered(self, day: str) -> set[str]:
        return set(self.rewrites[day]["loads"]) if day in self.rewrites else set()

    def _days(self, rewritten: bool) -> list[str]:
        return [name for name in self.appended if (name in self.rewrites) == rewritten]

    def _loads(self, in_use: bool) -> list[str]:
        """List the loads in rewritten partitions: active ones if ``in_use``, else superseded."""
        subdirs = []
        for partition in self._days(rewritten=True):
            superseded, loads = self._covered(partition), self.appended[partition]
            subdirs += [
                f"{partition}/{load}"
                for load in loads
                if (load not in superseded) == in_use
            ]
        return subdirs


def _read_latest_manifest(
    spark: SparkSession, path: str
) -> tuple[int, dict[str, _Rewrite]]:
    manifests = _list_manifests(spark, path)
    return len(manifests), (
        json.loads(read_text(spark, manifests[-1])) if manifests else {}
    )


def _list_manifests(spark: SparkSession, path: str) -> list[str]:
    return sorted(find(spark, f"{path}/{_REWRITE_DIR}/record_{'[0-9]' * 9}"))
