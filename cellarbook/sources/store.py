"""Atomic commits for job outputs.

Each run writes its datasets to its own directory, along with a manifest of all active parts, and then commits by
creating an empty marker file::

    <output>/0000000003-9f2c41d7/<dataset>/part-*.parquet
    <output>/0000000003-9f2c41d7/_contents.json
    <output>/_commits/0000/000/0000000003-9f2c41d7

An interrupted run leaves no marker, so it has no visible effect, and readers are isolated from writers. Readers need
only the latest marker. Cleanup of obsolete directories is left to the storage retention policy. Each output supports
a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import LongType, StructType

from cellarbook.operators.ranking import keep_max_per_key
from cellarbook.sources import filesystem
from cellarbook.sources.scratch import scratch_folder

# Appended parts are compacted only when more than this many are eligible.
COMPACT_AFTER = 4
# Parts with at least this many rows are excluded from compaction, unless later rows can supersede theirs.
LARGE_PART_ROWS = 100_000_000
# Maximum open files per task in a partitioned write. Beyond this, the task falls back to sorting its remaining rows.
OPEN_FILES_PER_TASK = 100

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class Part(NamedTuple):
    """Metadata for the rows written to a dataset by a single run."""

    number: int
    run: str
    rows: int


class Store:
    """A job's output location. Defaults to a scratch directory if no location is given."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = str(location) if location is not None else scratch_folder(spark)
        self._markers = filesystem.join(self.location, "_commits")

    def within(self, name: str) -> "Store":
        """Return a nested store for a job step that commits independently."""
        return Store(self.spark, filesystem.join(self.location, name))

    def next_number(self) -> int:
        run_id = self._newest_run(self._markers)
        return int(run_id.partition("-")[0]) + 1 if run_id else 0

    def is_empty(self) -> bool:
        return self.next_number() == 0

    def parts(self, dataset: str) -> list[Part]:
        """Return a dataset's active parts, oldest first."""
        return _parts(self._contents(), dataset)

    def facts(self) -> dict:
        """Return the custom metadata recorded by previous runs."""
        return self._contents()["facts"]

    def read(self, dataset: str, schema: StructType | None = None) -> DataFrame:
        """Read a dataset's latest snapshot. If there is none yet and a schema is given, return an empty DataFrame."""
        manifest = self._contents()
        if dataset in manifest["datasets"]:
            return _read_parts(self, manifest, dataset, _parts(manifest, dataset))
        if schema is None:
            raise FileNotFoundError(
                f"No run has finished writing {dataset} to {self.location}"
            )
        return self.spark.read.schema(schema).parquet()

    @contextmanager
    def commit(self, *, number: int | None = None) -> Iterator["Commit"]:
        """Open a commit whose writes become visible atomically when the block exits without an error."""
        commit = Commit(
            self, self.next_number() if number is None else number, self._contents()
        )
        yield commit
        if self.next_number() > commit.number:
            raise RuntimeError(
                f"Another run has written to {self.location} in the meantime"
            )
        filesystem.write_text(
            self.spark, commit.path("_contents.json"), json.dumps(commit.contents)
        )
        run_id = commit.run
        filesystem.create_empty_file(
            self.spark, filesystem.join(self._markers, run_id[:4], run_id[4:7], run_id)
        )

    def replace(self, **datasets: DataFrame) -> dict[str, int]:
        """Atomically overwrite the given datasets and return their row counts."""
        with self.commit() as commit:
            return commit.write_all(**datasets)

    def _contents(self) -> dict:
        if run_id := self._newest_run(self._markers):
            return json.loads(
                filesystem.read_text(
                    self.spark, filesystem.join(self.location, run_id, "_contents.json")
                )
            )
        return {"datasets": {}, "facts": {}}

    def _newest_run(self, folder: str, depth: int = 2) -> str | None:
        """Return the latest committed run ID. Markers are sharded by prefix to bound listings in long-lived streams."""
        for name in reversed(filesystem.list_names(self.spark, folder)):
            if run_id := (
                self._newest_run(filesystem.join(folder, name), depth - 1)
                if depth
                else name
            ):
                return run_id
        return None


class Commit:
    """The changes made to a store by a single run. Other datasets are carried over unchanged."""

    def __init__(self, store: Store, number: int, contents: dict) -> None:
        self.store = store
        self.number = number
        self.contents = contents
        self.run = f"{number:010d}-{uuid.uuid4().hex[:8]}"
        self.facts = contents["facts"]

    def path(self, name: str) -> str:
        return filesystem.join(self.store.location, self.run, name)

    def write(
        self,
        dataset: str,
        df: DataFrame,
        *,
        file_format: str = "parquet",
        **options: object,
    ) -> int:
        """Overwrite a dataset and return the observed row count. ``options`` are passed to the DataFrameWriter."""
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.save(
            self.path(dataset), file_format, **options
        )
        row_count = observation.get["rows"]
        parts = [Part(self.number, self.run, row_count)] if row_count else []
        self.contents["datasets"][dataset] = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "parts": parts,
        }
        return row_count

    def append(
        self,
        dataset: str,
        df: DataFrame,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Append rows to a dataset and return the net change in row count.

        A part is compacted only once the combined size of later parts reaches its own. This keeps write amplification
        logarithmic and the part count low. ``merge`` drops superseded rows during compaction.
        """
        parts = _parts(self.contents, dataset)
        compaction_start = _find_compaction_start(parts, spare_large=merge is None)
        if parts[compaction_start:]:
            df = df.unionByName(
                _read_parts(
                    self.store, self.contents, dataset, parts[compaction_start:]
                )
            )
            df = merge(df) if merge else df
        row_count = self.write(dataset, df)
        self.contents["datasets"][dataset]["parts"][:0] = parts[:compaction_start]
        return row_count - sum(part.rows for part in parts[compaction_start:])

    def read(self, dataset: str) -> DataFrame:
        return _read_parts(
            self.store, self.contents, dataset, _parts(self.contents, dataset)
        )

    def write_and_read(self, dataset: str, df: DataFrame) -> DataFrame:
        """Write a dataset and read it back for use by downstream outputs."""
        self.write(dataset, df)
        return self.read(dataset)

    def write_all(self, **datasets: DataFrame) -> dict[str, int]:
        """Overwrite several datasets concurrently and return their row counts."""
        return self.side_by_side(self.write, datasets)

    def side_by_side(
        self, write: Callable[[str, DataFrame], int], datasets: dict[str, DataFrame]
    ) -> dict[str, int]:
        with ThreadPoolExecutor(len(datasets)) as pool:
            futures = {
                dataset: pool.submit(
                    inheritable_thread_target(df.sparkSession)(write), dataset, df
                )
                for dataset, df in datasets.items()
            }
            return {dataset: future.result() for dataset, future in futures.items()}


def _parts(manifest: dict, dataset: str) -> list[Part]:
    return [
        Part(*part) for part in manifest["datasets"].get(dataset, {}).get("parts", ())
    ]


def _read_parts(
    store: Store, manifest: dict, dataset: str, parts: Sequence[Part]
) -> DataFrame:
    metadata = manifest["datasets"][dataset]
    paths = [filesystem.join(store.location, part.run, dataset) for part in parts]
    return store.spark.read.load(
        paths, metadata["format"], StructType.fromJson(metadata["schema"])
    )


def _find_compaction_start(parts: Sequence[Part], spare_large: bool) -> int:
    start, later_rows = len(parts), 0
    for index, part in reversed(list(enumerate(parts))):
        if spare_large and part.rows >= LARGE_PART_ROWS:
            break
        if later_rows >= part.rows and len(parts) - index > COMPACT_AFTER:
            start = index
        later_rows += part.rows
    return start


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already configures them.

    By default, a task first sorts its uncompressed rows by partition, which needs many times the size of its split.
    """
    with ExitStack() as stack:
        if spark.conf.get(_MAX_WRITERS_CONF, None) is None:
            spark.conf.set(_MAX_WRITERS_CONF, OPEN_FILES_PER_TASK)
            stack.callback(spark.conf.unset, _MAX_WRITERS_CONF)
        yield


def publish(df: DataFrame, output: str | None, dataset: str) -> DataFrame:
    """Overwrite a single dataset in ``output`` and return the written data."""
    with Store(df.sparkSession, output).commit() as commit:
        return commit.write_and_read(dataset, df)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Upserts append only the changed rows.

    Reads return the row with the highest ``recency`` values for each key, breaking ties by the latest commit.
    """

    store: Store
    dataset: str
    schema: StructType
    keys: Sequence[str]
    recency: Sequence[str] = ()

    def read(self) -> DataFrame:
        df = self.versions()
        if len(self.store.parts(self.dataset)) > 1:
            df = self._current(df)
        return df.drop("commit_no")

    def versions(self) -> DataFrame:
        """Scan all stored row versions, including superseded ones that compaction has not yet removed."""
        return self.store.read(
            self.dataset, StructType(list(self.schema)).add("commit_no", LongType())
        )

    def upsert(
        self, updates: DataFrame, number: int | None = None, **logs: DataFrame
    ) -> None:
        """Upsert ``updates`` (at most one row per key) and append to any ``logs`` datasets in the same commit."""
        with self.store.commit(number=number) as commit:
            writers = {name: partial(commit.append, name) for name in logs} | {
                self.dataset: partial(self.add, commit)
            }
            commit.side_by_side(
                lambda name, rows: writers[name](rows), {self.dataset: updates, **logs}
            )

    def add(self, commit: Commit, updates: DataFrame) -> int:
        """Upsert rows as part of an open commit."""
        df = updates.select(
            *self.schema.names, lit(commit.number).cast("long").alias("commit_no")
        )
        return commit.append(self.dataset, df, merge=self._current)

    def _current(self, rows: DataFrame) -> DataFrame:
        return keep_max_per_key(rows, self.keys, [*self.recency, "commit_no"])
