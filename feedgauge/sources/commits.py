"""Append-only Parquet tables with atomic commits.

Each write goes to a new numbered directory, and readers only load directories that contain Spark's
``_SUCCESS`` marker. An interrupted write is therefore never partially visible and cannot corrupt
existing data. A commit with the suffix ``-from-N`` supersedes all earlier commits from N onwards,
which are then no longer read and may be expired. Nothing is renamed or deleted, so this works on
object stores as well as HDFS. A table supports only one writer at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from feedgauge.operators.joins import Dimension
from feedgauge.sources import folders

_COMPACTION_FAN_IN = 8


@dataclass(frozen=True)
class CommitLog:
    """An append-only log of Parquet commits under ``path``."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def commits(self) -> list[str]:
        """List the completed commits that have not been superseded, oldest first."""
        candidates = self._begun()
        while live_commits := _filter_live_commits(candidates):
            markers = folders.find(
                self.spark, self.path, f"{{{','.join(live_commits)}}}/_SUCCESS"
            )
            incomplete = {
                name for name in live_commits if f"{name}/_SUCCESS" not in markers
            }
            if not incomplete:
                break
            candidates = [name for name in candidates if name not in incomplete]
        return live_commits

    def read(self, commits: list[str] | None = None) -> DataFrame:
        """Read the given commits, or the whole table by default. Empty if there are no commits."""
        names = self.commits() if commits is None else commits
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{n}" for n in names)
        )

    def next_number(self) -> int:
        """Return the sequence number of the next commit."""
        return (
            max((_parse_commit_range(name)[1] for name in self._begun()), default=0) + 1
        )

    def add(self, df: DataFrame, replacing: Sequence[str] = ()) -> str:
        """Commit ``df``, optionally ``replacing`` the latest commits, and return the commit name."""
        suffix = (
            f"-from-{_parse_commit_range(replacing[0])[0]:08d}" if replacing else ""
        )
        name = f"commit={self.next_number():08d}{suffix}"
        writer = df.write.options(**folders.SUCCESS_MARKER_OPTIONS).mode(
            "errorifexists"
        )
        writer.parquet(f"{self.path}/{name}")
        return name

    def append(
        self, df: DataFrame, merge: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Add a commit and return its rows, compacting to limit the directories a reader opens.

        Compaction is tiered: eight commits in one tier are merged into one commit in the next. A
        table of n commits is therefore read from about 7 log8(n) directories, and each row is
        rewritten log8(n) times. The first commit may be a full table import and is never compacted.
        """
        new_commit = self.add(df)
        while (
            len(recent_commits := self.commits()[1:][-_COMPACTION_FAN_IN:])
            == _COMPACTION_FAN_IN
        ):
            if _count_covered_commits(
                recent_commits[0]
            ) >= _COMPACTION_FAN_IN * _count_covered_commits(recent_commits[-1]):
                break
            self.add(
                merge(self.read(recent_commits)).hint("rebalance"),
                replacing=recent_commits,
            )
        return self.read([new_commit])

    def _begun(self) -> list[str]:
        return folders.find(self.spark, self.path, "commit=*")


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per value of ``keys``. Updates write only changed rows.

    ``combine`` reduces rows to one per key. It must be order-independent and unaffected by
    duplicates, like min or max, so that merging the same changes twice is idempotent. The whole
    table is compacted every ``compact_after`` commits to keep reads cheap.
    """

    log: CommitLog
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    compact_after: int = 16

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self.log.commits())

    def read(self) -> DataFrame:
        """Return the current rows."""
        live_commits = self.log.commits()
        base_df = self.log.read(live_commits[:1])
        return (
            self._updated(base_df, self.log.read(live_commits[1:]))
            if len(live_commits) > 1
            else base_df
        )

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``, inserting new keys and updating existing ones."""
        self.log.add(self.combine(changes_df))
        if len(live_commits := self.log.commits()) > self.compact_after:
            self.log.add(self.read(), replacing=live_commits)

    def _updated(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply the changes. If the change set is small, shuffle only the rows it may affect."""
        key_hash = xxhash64(*self.keys).alias("_key")
        changed_keys = Dimension(changes_df.select(key_hash).distinct(), ["_key"])
        if not changed_keys.is_small:
            return self.combine(base_df.unionByName(changes_df)).select(
                *base_df.columns
            )
        unmatched_df, matched_df = (
            changed_keys.attach(base_df.select("*", key_hash), ["_key"], how).drop(
                "_key"
            )
            for how in ("left_anti", "left_semi")
        )
        return unmatched_df.unionByName(
            self.combine(matched_df.unionByName(changes_df))
        )


def _filter_live_commits(names: list[str]) -> list[str]:
    live_commits, superseded_from = [], math.inf
    for name in reversed(names):
        start, end = _parse_commit_range(name)
        if end < superseded_from:
            live_commits.append(name)
            superseded_from = start
    return live_commits[::-1]


def _parse_commit_range(name: str) -> tuple[int, int]:
    """Return the inclusive range of commit numbers that a commit covers, ending with its own."""
    end, _, start = name.removeprefix("commit=").partition("-from-")
    return int(start or end), int(end)


def _count_covered_commits(name: str) -> int:
    start, end = _parse_commit_range(name)
    return end - start + 1
