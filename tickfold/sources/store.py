"""Result tables stored as append-only Parquet commits, safe across reruns and restarts.

Plain Parquet supports neither atomic overwrites nor merges. Each write therefore goes to a new directory,
``commit=<n>/kind=<kind>``, and becomes visible only once Spark writes its ``_SUCCESS`` marker. Interrupted
writes are ignored, and nothing is overwritten or deleted. A 'snapshot' holds the full table, 'changes'
hold upserted rows, and a 'digest' compacts all changes since the snapshot. Commits superseded by a
later snapshot or digest are no longer read and can be expired. A table supports one writer at a
time. Tables whose key includes the date column ``ts`` are partitioned by year within each commit.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.runtime import run_concurrently, new_run_dir, get_task_limit

_LOG = logging.getLogger(__name__)

# Compact after this many change commits to bound read amplification.
MAX_CHANGE_COMMITS = 32
# Compaction rewrites the snapshot only once the changes reach this fraction of its row count.
_REWRITE_THRESHOLD = 0.25
# Maximum number of key values in an IN filter. Above this, a range filter is used instead.
_MAX_FILTER_VALUES = 200
# Minimum snapshot size for date-range pruning before a join, and the estimated broadcast size of one range.
_LEAST_SIFTED_BYTES = 8 * 2**20
_BYTES_PER_STRETCH = 128
_YEAR_COLUMN = "ts_year"


class StoredTable:
    """A table that supports full overwrites and, given a ``key``, upserts. Files are sorted by that key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return bool(self._live_commits())

    def publish(self, rows: DataFrame, in_place: bool = False) -> DataFrame:
        """Replace the table's contents with ``rows`` and read back the new snapshot.

        If ``in_place`` is set, each task writes its own file per year, which avoids a full shuffle.
        """
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self._write(rows, "snapshot", in_place))
            .drop(_YEAR_COLUMN)
        )

    def upsert(self, rows: DataFrame, replacing: DataFrame | None = None) -> None:
        """Insert or update rows by key, writing only those rows.

        Keys that are in ``replacing`` but not in ``rows`` are deleted.
        """
        if not self.key:
            raise ValueError("a table needs a key to be upserted")
        n_commits = len(self._live_commits())
        if not n_commits:
            self._write(rows, "snapshot")
            return
        changes = rows.withColumn("_present", F.lit(True))
        if replacing is not None:
            changes = changes.join(
                replacing.select(self.key).distinct(), self.key, "full"
            )
        self._write(changes, "changes")
        if n_commits >= MAX_CHANGE_COMMITS:
            self._compact()

    def read(self, years: Sequence[int] | None = None) -> DataFrame:
        """Read the latest snapshot with all later changes applied. ``years`` filters a partitioned table."""
        commits = self._live_commits()
        if not commits:
            raise FileNotFoundError(f"no completed write under {self.path}")
        snapshot = self.spark.read.parquet(commits[0])
        rows, unchanged_parts = _filter_years(snapshot, years), []
        if len(commits) == 1:
            return rows
        if _YEAR_COLUMN in snapshot.columns:
            # Unchanged year partitions bypass the join to avoid a shuffle.
            changed = (
                F.col(_YEAR_COLUMN).isin(self._years_in(commits[1:])).eqNullSafe(True)
            )
            rows, *unchanged_parts = (
                _filter_years(snapshot.where(cond), years)
                for cond in (changed, ~changed)
            )
        changes = self._latest_changes(commits[1:], years)
        if range_split := self._sifted(rows, changes, commits[0]):
            rows, *unchanged_parts = *range_split, *unchanged_parts
        parts = [
            rows.join(changes, self.key, "left_anti"),
            changes.where("_present"),
            *unchanged_parts,
        ]
        return reduce(DataFrame.union, (part.select(rows.columns) for part in parts))

    def matching(self, batch: DataFrame) -> DataFrame:
        """Semi-join the table with ``batch`` on the key columns they share.

        Only the batch's year partitions are read, and its join key values are pushed down as scan filters.
        """
        join_keys = [name for name in self.key if name in batch.columns]
        years = (
            [year for (year,) in batch.select(F.year("ts")).distinct().collect()]
            if "ts" in join_keys
            else None
        )
        pruned = reduce(
            DataFrame.where,
            run_concurrently(
                self.spark, partial(_build_pruning_filter, batch), join_keys
            ),
            self.read(years),
        )
        if join_keys == self.key and (
            range_split := self._sifted(pruned, batch, self._live_commits()[0])
        ):
            pruned, _ = range_split
        return pruned.join(
            batch.select(join_keys).distinct(), join_keys, "left_semi"
        ).select(pruned.columns)

    def _sifted(
        self, rows: DataFrame, keys_df: DataFrame, snapshot_path: str
    ) -> tuple[DataFrame, DataFrame] | None:
        """Split ``rows`` into those inside and those outside their series' date range in ``keys_df``.

        The split does not shuffle ``rows`` and lets out-of-range rows skip the key join. If the date key is not
        ``ts``, all series share one date filter. Return None if the key lacks a series or date column, the
        table is too small to benefit, or there are too many ranges to broadcast.
        """
        series_keys = [name for name in self.key if name != "ts"]
        date_keys = [
            name
            for name, dtype in rows.dtypes
            if name in self.key and (name == "ts" or dtype == "date")
        ]
        if (
            not series_keys
            or not date_keys
            or _size(self.spark, snapshot_path) < _LEAST_SIFTED_BYTES
        ):
            return None
        if "ts" not in date_keys:
            date_filter = _build_pruning_filter(keys_df, date_keys[0]).eqNullSafe(True)
            return rows.where(date_filter), rows.where(~date_filter)
        date_ranges = keys_df.groupBy(series_keys).agg(F.min("ts"), F.max("ts"))
        date_ranges = date_ranges.toDF(
            *(f"_own_{name}" for name in series_keys), "_first", "_last"
        )
        if date_ranges.count() * _BYTES_PER_STRETCH > get_task_limit(
            self.spark, "broadcastBytes"
        ):
            return None
        in_range = [F.col(name) == F.col(f"_own_{name}") for name in series_keys] + [
            F.expr("ts BETWEEN _first AND _last")
        ]
        return tuple(
            rows.join(F.broadcast(date_ranges), in_range, how)
            for how in ("left_semi", "left_anti")
        )

    def _years_in(self, commits: list[str]) -> list[int]:
        names = {name for commit in commits for name in _list_dir(self.spark, commit)}
        return sorted(
            int(match[1])
            for name in names
            if (match := re.fullmatch(f"{_YEAR_COLUMN}=(-?[0-9]+)", name))
        )

    def _latest_changes(
        self, commits: list[str], years: Sequence[int] | None = None
    ) -> DataFrame:
        if not self.key:
            raise ValueError(
                f"{self.path} has been upserted, so reading it takes its key"
            )
        changes = _filter_years(
            self.spark.read.option("basePath", self.path).parquet(*commits), years
        )
        values = F.struct(changes.drop(*self.key, "commit", "kind").columns)
        return (
            changes.groupBy(self.key)
            .agg(F.max_by(values, "commit").alias("_row"))
            .select(*self.key, "_row.*")
        )

    def _compact(self) -> None:
        snapshot_path, *change_paths = self._live_commits()
        changes = self._latest_changes(change_paths)
        if (
            changes.count()
            < _REWRITE_THRESHOLD * self.spark.read.parquet(snapshot_path).count()
        ):
            self._write(changes, "digest")
        else:
            self._write(self.read(), "snapshot")

    def _write(self, rows: DataFrame, kind: str, in_place: bool = False) -> str:
        path = f"{self.path}/commit={max(self._commit_numbers(), default=0) + 1}/kind={kind}"
        if "ts" in self.key:
            # An empty partitioned write produces no files, so write an empty file to preserve the schema.
            rows.limit(0).write.parquet(f"{path}/{_YEAR_COLUMN}=0")
            df = rows.withColumn(_YEAR_COLUMN, F.year("ts"))
            df = df if in_place else df.hint("rebalance", _YEAR_COLUMN)
            writer = (
                df.sortWithinPartitions(_YEAR_COLUMN, *self.key)
                .write.partitionBy(_YEAR_COLUMN)
                .mode("append")
            )
        else:
            writer = (rows.sortWithinPartitions(self.key) if self.key else rows).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        _LOG.info("wrote %s", path)
        return path

    def _commit_numbers(self) -> list[int]:
        names = _list_dir(self.spark, self.path)
        return sorted(
            int(name.removeprefix("commit="))
            for name in names
            if name.startswith("commit=")
        )

    def _live_commits(self) -> list[str]:
        """List the latest completed snapshot, the latest digest after it, and any later changes, oldest first."""
        commits, kinds = [], ("snapshot", "digest", "changes")
        for number in reversed(self._commit_numbers()):
            commit_dir = f"{self.path}/commit={number}"
            kind = next(
                (
                    kind
                    for kind in kinds
                    if _exists(self.spark, f"{commit_dir}/kind={kind}/_SUCCESS")
                ),
                None,
            )
            if kind:
                commits.insert(0, f"{commit_dir}/kind={kind}")
            if kind == "snapshot":
                break
            if kind == "digest":
                kinds = ("snapshot",)
        return commits


class Outputs:
    """The output directory for a job's tables."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.folder = str(out_dir).rstrip("/") if out_dir else new_run_dir(spark)

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.folder}/{name}", key)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish a table and read it back, so downstream steps do not recompute it."""
        return self.table(name).publish(rows)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish independent tables concurrently."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, lambda name: self.write(name, tables[name]), tables
                ),
            )
        )


def _filter_years(df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    if years is not None and _YEAR_COLUMN in df.columns:
        df = df.where(F.col(_YEAR_COLUMN).isin(years))
    return df.drop(_YEAR_COLUMN)


def _build_pruning_filter(rows: DataFrame, name: str) -> Column:
    """Build an IN filter from a column's distinct values in ``rows``, or a range filter if there are too many.

    Values are collected as strings because Python dates do not cover Spark's full date range.
    """
    column = F.col(name)
    dtype = rows.schema[name].dataType.simpleString()
    distinct_values = (
        rows.select(column.cast("string")).distinct().take(_MAX_FILTER_VALUES + 1)
    )
    if len(distinct_values) <= _MAX_FILTER_VALUES:
        return column.isin([F.lit(value).cast(dtype) for (value,) in distinct_values])
    bounds = rows.agg(F.min(name).cast("string"), F.max(name).cast("string")).first()
    return column.between(*(F.lit(value).cast(dtype) for value in bounds))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path on any file system Spark can access."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def _size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def _list_dir(spark: SparkSession, path: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]
