"""Versioned Parquet tables for idempotent jobs.

Each version has its own directory and is committed once Spark writes its ``_SUCCESS`` marker. A job
that computes version ``n`` reads only ``before=n`` and writes only ``n``. A failure at any point
therefore leaves earlier versions readable, and retrying the step produces the same table.
"""

import json
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.plans import skipping
from starsift.plans.checkpoints import materialize
from starsift.plans.joins import lookup
from starsift.plans.prefilter import prefilter_for_join
from starsift.sources import files

# Number of versions, or compacted runs of versions, that are merged into one larger run.
MERGE_FACTOR = 16
# A lookup reads a page from every run, so indexed tables are compacted more often.
INDEX_MERGE_FACTOR = 4
# A retry needs the previous version, and concurrent readers may still be using older ones.
RETAINED_VERSIONS = 4
METADATA_FILE = "_table.json"


class VersionedTable:
    """A table in which each version is a full snapshot."""

    _WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = str(path)
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._stored_schema = StructType.fromDDL(f"{schema}, version bigint")
        self._description = {"kind": type(self).__name__, "schema": schema}

    def next_version(self) -> int:
        """Return the number of committed versions, which are numbered consecutively from 0."""

        def is_missing(version: int) -> bool:
            return not self._is_complete(self._folder(version))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=is_missing)

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write a version, overwriting any previous attempt, and return the stored rows."""
        if self._is_past(version):
            raise ValueError(
                f"{self.path} is past version {version}: another run has written it"
            )
        if version == 0:
            metadata_json = json.dumps(self._description)
            files.write_text_file(
                self.spark, f"{self.path}/{METADATA_FILE}", metadata_json
            )
        self._store(df.withColumn("version", F.lit(version)), self._folder(version))
        return self.written_in(version)

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written in ``version``, or an empty DataFrame if it is negative."""
        return self._scan([self._folder(version)] if version >= 0 else []).drop(
            "version"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self.written_in(self._end(before) - 1)

    def history(self, before: int | None = None) -> DataFrame:
        """Return the rows of every version, including the ``version`` column."""
        return self._scan(
            [self._folder(version) for version in range(self._end(before))]
        )

    def _is_past(self, version: int) -> bool:
        return files.exists(self.spark, self._folder(version + 1))

    def _end(self, before: int | None) -> int:
        return self.next_version() if before is None else before

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def _is_complete(self, folder: str) -> bool:
        return files.exists(self.spark, f"{folder}/_SUCCESS")

    def _store(self, df: DataFrame, folder: str) -> None:
        casts = [
            f"CAST({f.name} AS {f.dataType.simpleString()})"
            for f in self._stored_schema
        ]
        writer = self._writer(df.selectExpr(*casts))
        writer.mode("overwrite").options(**self._WRITE_OPTIONS).parquet(folder)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _scan(self, folders: list[str]) -> DataFrame:
        rows = self.spark.read.schema(self._stored_schema).parquet(*folders)
        return rows if folders else rows.limit(0)


class StateTable(VersionedTable):
    """A snapshot table that retains recent versions. Each job run deletes its own older ones."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._own = _RunVersionTracker(spark)

    def next_version(self) -> int:
        names = files.children(self.spark, self.path)
        versions = sorted(
            (int(name[1:]) for name in names if name[1:].isdigit()), reverse=True
        )
        return next((v + 1 for v in versions if self._is_complete(self._folder(v))), 0)

    def write(self, df: DataFrame, version: int) -> DataFrame:
        written = super().write(df, version)
        self._own.add(self._folder(version))
        return written

    def history(self, before: int | None = None) -> DataFrame:
        raise ValueError(f"{self.path} keeps no history")

    def _is_past(self, version: int) -> bool:
        return self.next_version() > version + 1


class AppendTable(VersionedTable):
    """An append-only table in which each version adds rows.

    Consecutive versions are also compacted into runs, so a read opens a logarithmic number of
    directories. Setting ``index`` enables lookups on those columns without a full scan.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, index: Sequence[str] = ()
    ):
        super().__init__(
            skipping.create_pushdown_session(spark) if index else spark, path, schema
        )
        self.index = self._description["index"] = list(index)

    def write(self, df: DataFrame, version: int) -> DataFrame:
        # Materialize for indexed tables because sorting reads its input twice.
        written = super().write(materialize(df) if self.index else df, version)
        end = version + 1
        if (length := self._run_length(end)) > 1:
            folders = [self._folder(version), *self._folders(end - length, version)]
            merged = self._condense(self._scan(folders))
            self._store(
                merged if self.index else merged.hint("rebalance"),
                self._run_folder(end),
            )
        return written

    def read(self, before: int | None = None) -> DataFrame:
        return self._condense(self.ever_stored(before)).drop("version")

    def unseen(
        self, rows: DataFrame, keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Anti-join materialized ``rows`` against the table, shuffling only candidate matches."""
        existing = self._near(rows, list(keys), before).join(
            rows, list(keys), "left_semi"
        )
        return rows.join(existing, list(keys), "left_anti")

    def find(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return all stored rows for the ``index`` values in ``keys_df``, which must be unique."""
        keys_df = keys_df.select(*self.index)
        rows = self._near(keys_df, self.index, before)
        return lookup(rows, keys_df, self.index, "left_semi").select(*self.columns)

    def ever_stored(self, before: int | None = None) -> DataFrame:
        """Return a raw scan with ``version``. Keyed tables may include superseded rows."""
        return self._scan(self._folders(0, self._end(before)))

    def _near(
        self, keys_df: DataFrame, keys: list[str], before: int | None
    ) -> DataFrame:
        """Prefilter ``ever_stored`` to the keys in ``keys_df``, allowing a few false positives."""
        if not (folders := self._folders(0, self._end(before))):
            return self._scan([])
        if keys != self.index:
            return prefilter_for_join(self._scan(folders), keys_df, keys)
        schema = StructType(list(self._stored_schema)).add(
            skipping.KEY_HASH_COLUMN, "long"
        )
        return skipping.prefilter_scan(
            self.spark.read.schema(schema).parquet(*folders), keys_df, keys
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self.index:
            return rows.write
        return skipping.sort_by_key_hash(rows, self.index).write.options(
            **skipping.WRITE_OPTIONS
        )

    def _condense(self, rows: DataFrame) -> DataFrame:
        return rows

    def _run_length(self, end: int) -> int:
        """Return the largest power of the merge factor that divides ``end``."""
        length = 1
        factor = INDEX_MERGE_FACTOR if self.index else MERGE_FACTOR
        while end % (length * factor) == 0:
            length *= factor
        return length

    def _run_folder(self, end: int) -> str:
        return f"{self.path}/merged/{end - self._run_length(end):08d}-{end - 1:08d}"

    def _folders(self, start: int, end: int) -> list[str]:
        """Return the fewest directories that cover the versions in ``range(start, end)``."""
        folders = []
        while end > start:
            is_merged = self._run_length(end) > 1 and self._is_complete(
                self._run_folder(end)
            )
            folders.append(
                self._run_folder(end) if is_merged else self._folder(end - 1)
            )
            end -= self._run_length(end) if is_merged else 1
        return folders


class TimedTable(AppendTable):
    """An ``AppendTable`` with a ``second bigint`` column, optimized for reading recent rows.

    Files are sorted by ``second`` and use small pages, so Parquet statistics can skip older data.
    """

    _WRITE_OPTIONS = AppendTable._WRITE_OPTIONS | skipping.WRITE_OPTIONS

    def since(self, second: int, before: int | None = None) -> DataFrame:
        """Return the rows at or after ``second``."""
        return self.read(before).filter(F.col("second") >= second)

    def _store(self, df: DataFrame, folder: str) -> None:
        super()._store(df.sortWithinPartitions("second"), folder)


class UpsertTable(AppendTable):
    """A keyed table in which each version stores only the upserted rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        index: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, index)
        self.keys = self._description["keys"] = list(keys)

    def matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the latest rows for the keys in ``keys_df``, filtering before deduplication."""
        key = F.struct(*self.keys)
        rows = self._near(keys_df, self.keys, before).join(
            keys_df.select(key.alias("_wanted")), key == F.col("_wanted"), "left_semi"
        )
        return self._condense(rows).drop("version")

    def accumulate(
        self, changes: DataFrame, version: int, **agg_funcs: Callable[[str], Column]
    ) -> DataFrame:
        """Aggregate ``changes`` with the existing rows by key and write the result as a version.

        ``changes`` must have one row per key. Columns are summed unless listed in ``agg_funcs``.
        """
        if version == 0:
            return self.write(changes, version)
        changes = materialize(changes)
        combined = (
            self.matching(changes, before=version)
            .unionByName(changes.select(*self.columns))
            .groupBy(*self.keys)
            .agg(
                *[
                    agg_funcs.get(name, F.sum)(name).alias(name)
                    for name in self._values()
                ]
            )
        )
        return self.write(combined, version)

    def _values(self) -> list[str]:
        return [name for name in self.columns if name not in self.keys]

    def _condense(self, rows: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "version").alias(name) for name in self._values()
        ]
        deduped = rows.groupBy(*self.keys).agg(
            F.max("version").alias("version"), *latest_values
        )
        return deduped.select(*self.columns, "version")


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned table at ``path``. It is safe to ``read()`` while its job is running."""
    metadata_json = files.read_text_file(spark, f"{path}/{METADATA_FILE}")
    if not metadata_json:
        raise FileNotFoundError(f"No versioned table at {path}")
    metadata = json.loads(metadata_json)
    table_classes = VersionedTable, StateTable, AppendTable, TimedTable, UpsertTable
    classes_by_name = {
        table_class.__name__: table_class for table_class in table_classes
    }
    return classes_by_name[metadata.pop("kind")](spark, path, **metadata)


class VersionedCounters:
    """Counters versioned alongside a job's tables, with the same retention as ``StateTable``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._own = _RunVersionTracker(spark)

    def read(self, before: int) -> Counter:
        """Return the counters prior to version ``before``. All counters start at zero."""
        if not before:
            return Counter()
        return Counter(
            json.loads(files.read_text_file(self.spark, self._file(before - 1)))
        )

    def add(self, version: int, **increments: int) -> Counter:
        """Write and return a version's incremented counters, overwriting any previous attempt."""
        totals = self.read(before=version) + Counter(increments)
        files.write_text_file(self.spark, self._file(version), json.dumps(totals))
        self._own.add(self._file(version))
        return totals

    def _file(self, version: int) -> str:
        return f"{self.path}/v{version:08d}.json"


class _RunVersionTracker:
    """Tracks the versions written by this job run. Versions from earlier runs are never deleted."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, deque()

    def add(self, path: str) -> None:
        """Record a newly written version and delete the oldest beyond ``RETAINED_VERSIONS``."""
        if path not in self.paths:
            self.paths.append(path)
        if len(self.paths) > RETAINED_VERSIONS:
            file_system, expired_path = files.resolve(self.spark, self.paths.popleft())
            file_system.delete(expired_path, True)
