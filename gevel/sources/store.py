"""A transactional store for job output, with atomic commits across multiple Parquet tables.

Spark writes a change set to a hidden staging directory, and a single rename commits it as the next version::

    <location>/commits/00000002/listings/part-*.parquet
    <location>/commits/00000002/quarantine/part-*.parquet
    <location>/commits/00000002/_state.json

The latest commit holds the metadata of the whole store. Committed files are never modified or deleted, so readers get
snapshot isolation. The file system must support atomic directory renames, as HDFS and POSIX file systems do.
"""

from __future__ import annotations

import logging
import random
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import TYPE_CHECKING

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, substring_index

from gevel.functions.columns import alias_columns
from gevel.sources.files import Folder, scratch_location

if TYPE_CHECKING:
    from gevel.sources.tables import Table

log = logging.getLogger(__name__)

COMMITS_DIR = "commits"
MAX_ATTEMPTS = 20

# Size-tiered compaction merges this many similar-sized folders, so a row is rewritten once per 8x growth of its table.
FOLDERS_PER_MERGE = 8
_SMALL_FOLDER_BYTES = 1 << 20

_STATE_FILE = "_state.json"
_PAUSE_SECONDS = 0.05


class CommitConflictError(RuntimeError):
    """Raised when every commit attempt conflicts with a concurrent writer."""


@dataclass(frozen=True)
class StoreState:
    """Store metadata as of a commit. Each folder records its size (``bytes``) and excluded files (``without``)."""

    number: int = 0
    columns: dict[str, dict[str, str]] = field(default_factory=dict)
    folders: dict[str, dict[str, dict]] = field(default_factory=dict)
    positions: dict[str, int] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)


@dataclass
class Change:
    """The rows, input offsets and counters to commit in one transaction.

    ``append`` adds rows, ``replace`` overwrites whole tables, and ``rewrite`` supersedes the ``retired`` folders and
    files. ``survives`` checks whether the change is still valid after concurrent table changes since the given state.
    """

    append: dict[Table, DataFrame] = field(default_factory=dict)
    replace: dict[Table, DataFrame] = field(default_factory=dict)
    rewrite: dict[Table, DataFrame] = field(default_factory=dict)
    retired: Collection[str] = ()
    positions: dict[str, int] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)
    observations: list[Observation] = field(default_factory=list)
    survives: Callable[[StoreState], bool] = lambda _: False

    def counting(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Return the rows with observed metrics attached, which update the counters when the change is written."""
        self.observations.append(Observation())
        return rows.observe(self.observations[-1], *alias_columns(**metrics))

    def outputs(self) -> list[tuple[Table, str, DataFrame]]:
        """Return (table, subfolder, rows) tuples. Rewrites use a separate subfolder so streaming readers skip them."""
        new_outputs = [
            (table, table.name, rows)
            for table, rows in (self.append | self.replace).items()
        ]
        return new_outputs + [
            (table, f"rewritten-{table.name}", rows)
            for table, rows in self.rewrite.items()
        ]


def run_concurrently(spark: SparkSession, jobs: list[Callable]) -> list:
    """Run independent Spark actions concurrently and return their results."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


class Store:
    """A snapshot of a store as of the last refresh. Jobs that share a location each open their own instance."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.state = StoreState()
        self._commits = Folder(spark, f"{self.location}/{COMMITS_DIR}")
        self.refresh()

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Store:
        """Create an empty store in the cluster's shared checkpoint directory."""
        return cls(spark, scratch_location(spark, purpose))

    def refresh(self) -> Store:
        """Advance to the latest commit, using exponential search over the commit numbers."""
        latest, step = self.state.number, 1
        while step:
            found = self._commits.has(f"{latest + step:08d}/{_STATE_FILE}")
            latest, step = (latest + step, 2 * step) if found else (latest, step // 2)
        if latest > self.state.number:
            self.state = StoreState(
                **self._commits.read_json(f"{latest:08d}/{_STATE_FILE}")
            )
        return self

    def contents(self) -> dict[str, list[str]]:
        """Return the Parquet folder paths of each table."""
        return {
            name: [self._commits / folder for folder in folders]
            for name, folders in self.state.folders.items()
        }

    def folders(self, table: Table, since: StoreState | None = None) -> dict[str, dict]:
        """Return a table's folders and their metadata, optionally only those added since an earlier state."""
        previous = since.folders.get(table.name, {}) if since else {}
        return {
            name: meta
            for name, meta in self.state.folders.get(table.name, {}).items()
            if name not in previous
        }

    def read(self, table: Table, folders: dict[str, dict] | None = None) -> DataFrame:
        """Read a table, or a subset of its folders. The result is empty if the table was never written."""
        return table.combine(self.read_with_files(table, folders).drop("file"))

    def read_with_files(
        self, table: Table, folders: dict[str, dict] | None = None
    ) -> DataFrame:
        """Read the rows as stored, with a ``file`` column naming the source file to retire when rewriting a row."""
        folders = self.folders(table) if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], f"{table.schema}, file string").limit(
                0
            )
        df = self.spark.read.schema(table.schema).parquet(
            *(self._commits / name for name in folders)
        )
        df = df.withColumn("file", substring_index("_metadata.file_path", "/", -3))
        excluded_files = [file for meta in folders.values() for file in meta["without"]]
        return df.filter(~col("file").isin(excluded_files)) if excluded_files else df

    def read_history(self, table: Table) -> DataFrame:
        """Read all rows ever added to a table, including those that have since been replaced."""
        if not self.folders(table):
            return self.read(table)
        return self.spark.read.schema(table.schema).parquet(
            self._commits / f"[0-9]*/{table.name}"
        )

    def position(self, name: str) -> int | None:
        """Return the last offset committed under a name."""
        return self.state.positions.get(name)

    def counters(self) -> Counter:
        """Return the counter totals across all commits."""
        return Counter(self.state.counters)

    def update(self, plan: Callable[[], Change | None]) -> Counter:
        """Commit the change set that ``plan`` builds from the current state, if any, and return its counters.

        Uses optimistic concurrency: after a conflicting commit, the change is replanned with jittered backoff.
        """
        self._commits.require_atomic_renames()
        for attempt in range(MAX_ATTEMPTS):
            time.sleep(random.uniform(0, _PAUSE_SECONDS * attempt**2))
            base_state = self.refresh().state
            change = plan()
            if change is None:
                return Counter()
            with self._commits.draft() as staging_dir:
                self._write(change, staging_dir)
                committed = self._publish(change, staging_dir, base_state)
            if committed:
                for table in change.append | change.rewrite:
                    self._merge_folders(
                        replace(
                            table, fields=tuple(self.state.columns[table.name].items())
                        )
                    )
                return Counter(change.counters)
        raise CommitConflictError(
            f"{self.location} changed during each of {MAX_ATTEMPTS} attempts"
        )

    def seed(self, table: Table, rows: DataFrame) -> Store:
        """Initialize a table with the given rows, unless it already exists in the store."""
        self.update(
            lambda: (
                None
                if self.folders(table)
                else Change(append={table: table.in_key_ranges(rows)})
            )
        )
        return self

    def _merge_folders(self, table: Table) -> None:
        """Compact a table's similar-sized folders into one, sorted by the table's key."""

        def plan_compaction() -> Change | None:
            size_tiers = defaultdict(dict)
            for name, meta in self.folders(table).items():
                size_tiers[(meta["bytes"] // _SMALL_FOLDER_BYTES).bit_length() // 3][
                    name
                ] = meta
            if len(candidates := max(size_tiers.values(), key=len)) < FOLDERS_PER_MERGE:
                return None
            change = Change(
                retired=candidates,
                survives=lambda _: candidates.items() <= self.folders(table).items(),
            )
            change.rewrite[table] = table.in_key_ranges(
                self.read(table, candidates).hint("rebalance")
            )
            return change

        try:
            self.update(plan_compaction)
        except Exception:
            # The preceding change is committed and must not be reported as failed. The next commit retries compaction.
            log.exception(
                "could not merge the folders of %s in %s", table.name, self.location
            )

    def _write(self, change: Change, staging_dir: str) -> None:
        writes = [
            partial(table.write, df, self._commits / f"{staging_dir}/{subfolder}")
            for table, subfolder, df in change.outputs()
        ]
        run_concurrently(self.spark, writes)
        for observation in change.observations:
            change.counters.update(observation.get)

    def _publish(
        self, change: Change, staging_dir: str, base_state: StoreState
    ) -> bool:
        for _ in range(MAX_ATTEMPTS):
            current = self.refresh().state
            offsets_changed = any(
                current.positions.get(name) != base_state.positions.get(name)
                for name in change.positions
            )
            if offsets_changed or (
                current.folders != base_state.folders
                and not change.survives(base_state)
            ):
                break
            base_state, commit = current, f"{current.number + 1:08d}"
            self._commits.write_json(
                f"{staging_dir}/{_STATE_FILE}",
                asdict(self._state_after(change, staging_dir, commit)),
                again=True,
            )
            if self._commits.claim(staging_dir, commit):
                self.refresh()
                return True
        return False

    def _state_after(self, change: Change, staging_dir: str, commit: str) -> StoreState:
        folders = asdict(self.state)["folders"] | {
            table.name: {} for table in change.replace
        }
        for table_folders in folders.values():
            for path in change.retired:
                table_folders.pop(path, None)
                if parent_meta := table_folders.get(path.rpartition("/")[0]):
                    parent_meta["without"].append(path)
        columns = dict(self.state.columns)
        for table, subfolder, _ in change.outputs():
            columns[table.name] = columns.get(table.name, {}) | dict(table.fields)
            meta = {
                "bytes": self._commits.size_of(f"{staging_dir}/{subfolder}"),
                "without": [],
            }
            folders.setdefault(table.name, {})[f"{commit}/{subfolder}"] = meta
        counters = self.counters()
        counters.update(change.counters)
        return StoreState(
            self.state.number + 1,
            columns,
            folders,
            self.state.positions | change.positions,
            dict(counters),
        )
