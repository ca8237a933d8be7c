"""Align the members of many portfolios to per-portfolio calendars.

Each symbol's history is packed into one row of arrays before it is joined to portfolios, so joins
shuffle one row per member instead of one per member and day. Array length is bounded by the
calendar. Members are hashed into blocks of bounded size, and no step needs more than a few blocks
in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.operators.grouped import Group
from tickfold.operators.histories import (
    cropped,
    build_group_calendars,
    estimate_history_bytes,
    select_on_dates,
    pack_histories,
    get_packed_columns,
)
from tickfold.operators.skew import broadcast_if_small, salted_join, with_rank
from tickfold.operators.timeseries import with_returns
from tickfold.runtime import (
    run_concurrently,
    keep_in_place,
    materialize,
    task_count,
    get_task_limit,
)

PORTFOLIO_KEYS = ("portfolio_id",)
# Approximate limit on series bytes per task, so that sorts do not spill to disk.
_SERIES_BYTES_PER_TASK = 64 * 2**20
# Target number of dates across a task's groups, since a backtest aggregates and sorts several rows per date.
_DATES_PER_TASK = 250_000


@dataclass(frozen=True)
class Panel:
    """Groups of symbols, each aligned to its own calendar.

    Attributes:
        keys: The columns that identify a group, such as a portfolio.
        members: One row per group and ``symbol``. Extra columns are passed through to the series.
        histories: One row per symbol; see :mod:`tickfold.operators.histories`.
        calendars: One row per group, with its ascending ``dates``, ``n_members`` and ``n_blocks``.
        max_blocks: The number of blocks in the largest group.
        min_dates: The minimum number of dates a group needs to be included in the series.
        history_bytes: The measured size of ``histories``.
        series_bytes: The total size of all members' series, used to choose the partition count.
        at_hand: The cached arrays of the single-block groups, set by :meth:`gathered`.
        popular: The most widely held histories that fit in a broadcast, if ``histories`` as a whole does not.
        n_dates: The total length of all calendars, which may require more tasks than ``series_bytes`` alone.
        of_wide: The histories of the multi-block groups and their size in bytes, if materialized separately.
    """

    keys: tuple[str, ...]
    members: DataFrame
    histories: DataFrame
    calendars: DataFrame
    max_blocks: int
    min_dates: int
    history_bytes: int
    series_bytes: int = 0
    at_hand: tuple[DataFrame, ...] = ()
    popular: DataFrame | None = None
    n_dates: int = 0
    of_wide: tuple[DataFrame, int] | None = None

    @classmethod
    def line_up(
        cls,
        members: DataFrame,
        histories: DataFrame,
        keys: Sequence[str],
        shared: bool,
        block_size: int | None = None,
    ) -> Panel:
        """Build a panel, deriving each group's calendar from its members' histories.

        If ``shared``, use the dates on which all members have a return; otherwise those on which any has a value.
        """
        calendars = build_group_calendars(members, histories, keys, shared)
        panel = cls.on_calendars(
            members, histories, keys, calendars, block_size
        ).with_min_dates(int(shared))
        return (
            panel
            if panel._broadcasts()
            else replace(
                panel, popular=_select_broadcast_histories(members, histories)
            )._wide_apart()
        )

    @classmethod
    def on_calendars(
        cls,
        members: DataFrame,
        histories: DataFrame,
        keys: Sequence[str],
        calendars: DataFrame,
        block_size: int | None = None,
        widening: int = 1,
    ) -> Panel:
        """Build a panel from ``calendars``, which provides each group's ``dates`` and ``n_members``.

        Groups that exceed one block are split into blocks ``widening`` times as large, which suits short calendars.
        """
        block_size = block_size or get_task_limit(
            members.sparkSession, "membersPerBlock"
        )
        n_blocks = 1 + F.ceil(
            (F.col("n_members") - block_size) / (widening * block_size)
        )
        calendars = materialize(calendars.withColumn("n_blocks", n_blocks.cast("int")))
        sizes = histories.select(estimate_history_bytes(histories).alias("bytes"))
        group_sizes = calendars.selectExpr(
            "n_blocks", "size(dates) AS n_dates", "n_members * size(dates) AS n_cells"
        )
        sizes = sizes.unionByName(group_sizes, allowMissingColumns=True)
        agg_exprs = (
            F.sum("bytes"),
            F.max("n_blocks"),
            F.sum("n_dates"),
            F.sum("n_cells"),
        )
        history_bytes, max_blocks, n_dates, n_cells = sizes.agg(*agg_exprs).first()
        series_bytes = (n_cells or 0) * (4 + 8 * len(get_packed_columns(histories)))
        panel = cls(
            tuple(keys),
            members,
            histories,
            calendars,
            max_blocks or 1,
            0,
            history_bytes or 0,
            series_bytes,
        )
        return replace(panel, n_dates=n_dates or 0)

    @property
    def n_tasks(self) -> int:
        """The number of partitions of the series."""
        n_full_tasks = max(
            self.series_bytes // _SERIES_BYTES_PER_TASK, self.n_dates // _DATES_PER_TASK
        )
        return max(task_count(self.members.sparkSession), n_full_tasks + 1)

    @property
    def blocks(self) -> list[str]:
        """The columns that identify a block: the group keys, plus ``block`` if any group has multiple blocks."""
        return [*self.keys, "block"] if self.max_blocks > 1 else list(self.keys)

    @property
    def dated(self) -> DataFrame:
        """The calendars of the groups with at least ``min_dates`` dates."""
        return self.calendars.where(F.size("dates") >= self.min_dates)

    @cached_property
    def series(self) -> DataFrame:
        """One row per member, with its group's ``n_members`` and ``dates`` and date-aligned arrays such as ``ret``.

        Each of the :meth:`parts` is already partitioned, so grouping it by :attr:`blocks` needs no extra shuffle.
        Histories are broadcast if they are small enough. Otherwise only the :attr:`popular` ones
        are broadcast. The rest go through a salted join and are trimmed to the group's date range
        before being repartitioned by block.
        """
        if self.at_hand:
            return self._series_at_hand()
        members, calendars = self.members, self.dated
        if self.max_blocks > 1:
            members = members.join(calendars.drop("dates"), list(self.keys))
            members = members.withColumn(
                "block", F.pmod(F.xxhash64("symbol"), F.col("n_blocks")).cast("int")
            )
            calendars = calendars.selectExpr(
                *self.keys, "dates", "explode(sequence(0, n_blocks - 1)) AS block"
            )
        partitioning = (self.n_tasks, *self.blocks)
        if self._broadcasts():
            member_histories = members.repartition(*partitioning).join(
                F.broadcast(self.histories), "symbol", "left"
            )
        else:
            date_ranges = self.dated.selectExpr(
                *self.keys, "array_min(dates) AS _first", "array_max(dates) AS _last"
            )
            member_histories = salted_join(
                members.join(date_ranges, list(self.keys)),
                self._rare(),
                ["symbol"],
                self.keys,
                "left",
            )
            member_histories = cropped(
                member_histories, get_packed_columns(self.histories), "_first", "_last"
            )
            member_histories = self._with_popular(
                member_histories.drop("_first", "_last").repartition(*partitioning)
            )
        aligned_cols = {
            value: select_on_dates(value)
            for value in get_packed_columns(self.histories)
        }
        return (
            member_histories.join(calendars, self.blocks)
            .withColumns(aligned_cols)
            .drop("first_ts")
        )

    def gathered(self) -> Panel:
        """Cache the series for jobs that read them repeatedly, so histories are shuffled to their groups only once.

        Derived panels reuse the cache, and their members must be a subset of this panel's. Broadcast
        histories need no caching, and multi-block groups still join their histories on each use.
        """
        if self._broadcasts() or self.at_hand:
            return self
        member_keys = [*self.keys, "symbol"]
        series = (
            self.with_members(self.members.select(member_keys).distinct())
            .narrow()
            .series
        )
        arrays = series.select(
            *member_keys, *get_packed_columns(self.histories)
        ).sortWithinPartitions(*self.keys)
        return replace(self, at_hand=(keep_in_place(arrays),))

    def parts(self) -> list[Panel]:
        """Split the groups into panels whose series are each partitioned by block."""
        return (
            [self.narrow(), self.wide()]
            if self.at_hand and self.max_blocks > 1
            else [self]
        )

    def by_group(self, aggregate_fn: Callable[[Panel], DataFrame]) -> DataFrame:
        """Apply ``aggregate_fn`` and return the result partitioned by the group keys.

        Single-block and multi-block groups are aggregated separately, so one large group does not force
        a shuffle of the others.
        """
        if self.max_blocks == 1:
            return aggregate_fn(self)
        panel = self.with_members(materialize(self.members))
        return aggregate_fn(panel.narrow()).union(
            aggregate_fn(panel.wide()).repartition(self.n_tasks, *self.keys)
        )

    def rows(self, *values: str) -> DataFrame:
        """Explode the series to one row per member and date, with ``ts``, zero-based ``date_index`` and ``values``."""
        exploded = F.posexplode(F.arrays_zip("dates", *values)).alias(
            "date_index", "cell"
        )
        return self.series.select(*self.members.columns, exploded).select(
            *self.members.columns,
            F.col("cell.dates").alias("ts"),
            F.col("date_index").cast("bigint"),
            *(f"cell.{value}" for value in values),
        )

    def on_shared_dates(self) -> Panel:
        """Realign each group to its members' common dates without rescanning the bars."""
        return Panel.line_up(
            self.members,
            self.histories.select("symbol", "first_ts", "ret"),
            self.keys,
            shared=True,
        )

    def with_min_dates(self, count: int) -> Panel:
        """Return a panel whose series exclude groups with fewer than ``count`` dates."""
        return replace(self, min_dates=max(count, self.min_dates))

    def with_min_members(self, count: int) -> Panel:
        """Return a panel whose series exclude groups with fewer than ``count`` members."""
        return replace(
            self, calendars=self.calendars.where(F.col("n_members") >= count)
        )

    def with_members(self, members: DataFrame) -> Panel:
        """Return a panel with the given ``members`` and their columns, leaving the calendars unchanged."""
        return replace(self, members=members)

    def reduced_to(self, members: DataFrame) -> Panel:
        """Restrict the groups to ``members``, recomputing member and block counts but keeping the dates."""
        member_counts = members.groupBy(*self.keys).agg(F.count("*").alias("n_members"))
        calendars = self.calendars.select(*self.keys, "dates").join(
            member_counts, list(self.keys)
        )
        reduced = Panel.on_calendars(
            members, self.histories, self.keys, calendars
        ).with_min_dates(self.min_dates)
        if not self.at_hand:
            return reduced
        reduced = replace(reduced, series_bytes=self.series_bytes)._wide_apart()
        cached_arrays = self.at_hand
        if self.max_blocks > 1:
            previously_wide = reduced.with_members(
                members.join(self.wide().calendars, list(self.keys), "left_semi")
            )
            cached_arrays += (
                replace(previously_wide, histories=self.wide().histories)
                .gathered()
                .at_hand
            )
        return replace(reduced, at_hand=cached_arrays)

    def narrow(self) -> Panel:
        """Return a panel of the single-block groups."""
        if self.max_blocks == 1:
            return self
        calendars = self.calendars.where(F.col("n_blocks") == 1)
        # Without materializing, this join's small output would determine the series' partition count,
        # because Spark drops a repartition on keys the rows are already partitioned by.
        members = materialize(
            self.members.join(calendars, list(self.keys), "left_semi")
        )
        return replace(self, members=members, calendars=calendars, max_blocks=1)

    def wide(self) -> Panel:
        """Return a panel of the multi-block groups."""
        wide = replace(
            self,
            calendars=self.calendars.where(F.col("n_blocks") > 1),
            at_hand=(),
            popular=None,
        )
        return (
            replace(wide, histories=self.of_wide[0], history_bytes=self.of_wide[1])
            if self.of_wide
            else wide
        )

    def count_wide_blocks(self) -> int:
        """Count the blocks in all multi-block groups with at least ``min_dates`` dates."""
        return (
            0
            if self.max_blocks == 1
            else self.wide().dated.agg(F.sum("n_blocks")).first()[0] or 0
        )

    def with_rank(
        self, df: DataFrame, order_by: Sequence[Column | str], rank_col: str
    ) -> DataFrame:
        """Add a 1-based row number within each group, using a plain window if every group fits in one block."""
        if self.max_blocks > 1:
            return with_rank(df, self.keys, order_by, rank_col)
        return df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*self.keys).orderBy(*order_by)),
        )

    def _broadcasts(self) -> bool:
        return self.history_bytes <= get_task_limit(
            self.members.sparkSession, "broadcastBytes"
        )

    def _wide_apart(self) -> Panel:
        """Materialize the multi-block groups' histories separately, so their joins move no unrelated histories.

        Skipped if they make up more than half of ``history_bytes``.
        """
        if self.max_blocks == 1:
            return self
        symbols = self.members.join(
            self.wide().calendars, list(self.keys), "left_semi"
        ).select("symbol")
        sizes = self.histories.select(
            "symbol", estimate_history_bytes(self.histories).alias("bytes")
        )
        sizes = sizes.join(symbols, "symbol", "left_semi")
        n_bytes, symbol_bytes = sizes.agg(
            F.sum("bytes"), F.sum(100 + F.octet_length("symbol"))
        ).first()
        if not n_bytes or 2 * n_bytes > self.history_bytes:
            return self
        wide_histories = self.histories.join(
            broadcast_if_small(sizes.select("symbol"), symbol_bytes),
            "symbol",
            "left_semi",
        )
        return replace(self, of_wide=(materialize(wide_histories), n_bytes))

    def _rare(self) -> DataFrame:
        """Return the histories that are not in :attr:`popular`.

        Spark cannot tell how small ``popular`` is, and would shuffle all histories without the broadcast hint.
        """
        if self.popular is None:
            return self.histories
        return self.histories.join(
            F.broadcast(self.popular.select("symbol")), "symbol", "left_anti"
        )

    def _with_popular(self, member_histories: DataFrame) -> DataFrame:
        if self.popular is None:
            return member_histories
        history_cols = self.popular.drop("symbol").columns
        popular = F.broadcast(
            self.popular.select("symbol", F.struct(history_cols).alias("_popular"))
        )
        # Popular histories are not trimmed, so their first_ts must override the one that trimming set on the member row.
        coalesced_cols = {
            name: F.coalesce(F.col("_popular")[name], name) for name in history_cols
        }
        return (
            member_histories.join(popular, "symbol", "left")
            .withColumns(coalesced_cols)
            .drop("_popular")
        )

    def _series_at_hand(self) -> DataFrame:
        if self.max_blocks > 1:
            return (
                self.narrow()
                .series.withColumn("block", F.lit(0))
                .unionByName(self.wide().series)
            )
        keys = list(self.keys)
        members = self.members.withColumnRenamed("symbol", "_member")
        # An equality predicate would make symbol a join key, and Spark would shuffle the arrays by it.
        is_member = F.col("symbol").between(F.col("_member"), F.col("_member"))
        matched_dfs = (
            df.hint("merge").join(members, keys).where(is_member).drop("_member")
            for df in self.at_hand
        )
        return reduce(
            DataFrame.union, (df.join(self.dated, keys) for df in matched_dfs)
        )


def build_inner_panel(
    members: DataFrame,
    bars: DataFrame,
    keys: Sequence[str] = PORTFOLIO_KEYS,
    extra_cols: Sequence[str] = (),
) -> Panel:
    """Build a panel of returns on the dates on which every member of the group has one.

    Returns are computed before alignment. If any member has no bars, its group has no dates and
    no series. ``extra_cols`` lists additional double columns of ``bars`` to align.
    """
    return Panel.line_up(
        *_materialise_inputs(members, bars, ["ret", *extra_cols]), keys, shared=True
    )


def build_outer_panel(
    members: DataFrame, bars: DataFrame, keys: Sequence[str] = PORTFOLIO_KEYS
) -> Panel:
    """Build a panel of close prices and returns on the dates on which any member has a bar, with nulls for gaps."""
    return Panel.line_up(
        *_materialise_inputs(members, bars, ["close_price", "ret"]), keys, shared=False
    )


def to_date_matrix(members: Group, value: str = "ret") -> np.ndarray:
    """Convert one array column of a block's series to a (dates, members) matrix. Runs inside a task."""
    return members[value].T


def _select_broadcast_histories(
    members: DataFrame, histories: DataFrame
) -> DataFrame | None:
    """Select the most widely held histories that together fit the broadcast limit, or return None if none qualify.

    Only the total bytes per holder count are collected, and n members yield at most sqrt(2n) distinct counts.
    """
    holder_counts = members.groupBy("symbol").count()
    sizes = histories.select(
        "symbol", estimate_history_bytes(histories).alias("bytes")
    ).join(holder_counts, "symbol")
    remaining_bytes = get_task_limit(members.sparkSession, "broadcastBytes")
    min_holders = None
    for n_holders, n_bytes in sorted(
        sizes.groupBy("count").sum("bytes").collect(), reverse=True
    ):
        if n_holders == 1 or n_bytes > remaining_bytes:
            break
        remaining_bytes = remaining_bytes - n_bytes
        min_holders = n_holders
    if min_holders is None:
        return None
    return materialize(
        histories.join(
            F.broadcast(sizes.where(F.col("count") >= min_holders)),
            "symbol",
            "left_semi",
        )
    )


def _materialise_inputs(
    members: DataFrame, bars: DataFrame, values: Sequence[str]
) -> list[DataFrame]:
    """Materialize the members and their symbols' packed histories, so the bars are scanned only once."""
    # Spark pushes this join down to the scan if it can broadcast the symbols. Without a broadcast, joining before
    # packing would shuffle every bar.
    histories = pack_histories(with_returns(bars), values).join(
        members.select("symbol").distinct(), "symbol", "left_semi"
    )
    return run_concurrently(members.sparkSession, materialize, [members, histories])
