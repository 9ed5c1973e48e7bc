"""Streaming counts: per-batch, cumulative and windowed.

Each job writes its result after every batch and returns the totals once the stream ends. Rows are
counted by event time, so the totals do not depend on batch boundaries.

Windowed jobs do not use Spark's state store. Their state is stored alongside their output, in
partitions of a few minutes, and a batch reads and rewrites only the partitions it affects. Arbitrarily
late rows are therefore counted, and neither memory use nor work per batch grows with the history.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.times import interval_start
from gaugeworks.operators.aggregates import count_by
from gaugeworks.plans.workspace import freeze
from gaugeworks.sources.files import from_rows
from gaugeworks.sources.storage import escape_glob
from gaugeworks.sources.versions import PartitionedTable, VersionedFolder
from gaugeworks.streaming.runs import StreamRun, Transform

WINDOW_COLUMNS = ("window_start", "window_end")
SECONDS_PER_PARTITION = 300

# Each window in a span takes one bit of a bigint bitmask.
_WINDOWS_PER_SPAN = 62


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` seconds over the event-time column ``time``, ending at every multiple of ``slide``.

    Omit ``slide`` for tumbling windows.
    """

    time: str
    length: int
    slide: int | None = None

    def __post_init__(self) -> None:
        if self.length <= 0 or (
            self.slide is not None and not 0 < self.slide <= self.length
        ):
            raise ValueError(
                f"need 0 < slide <= length, but the slide is {self.slide} and the length {self.length}"
            )

    @property
    def step(self) -> int:
        """The effective slide interval, in seconds."""
        return self.slide or self.length

    def ends(self, epoch_seconds: Column) -> Column:
        """Explode a timestamp into the end times, in epoch seconds, of the windows that contain it."""
        first_end = epoch_seconds - F.pmod(epoch_seconds, F.lit(self.step)) + self.step
        return F.explode(
            F.sequence(first_end, epoch_seconds + self.length, F.lit(self.step))
        )

    def bounds(self, end: Column) -> list[Column]:
        """Return the ``WINDOW_COLUMNS`` of the window ending at ``end``."""
        return [
            F.timestamp_seconds(bound).alias(name)
            for name, bound in zip(WINDOW_COLUMNS, (end - self.length, end))
        ]


def _counts(conditions: dict[str, Column]) -> list[Column]:
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def interval_counts(
    batch: DataFrame,
    time_col: str,
    keys: Sequence[str],
    seconds: int = 1,
    **conditions: Column,
) -> DataFrame:
    """Count the rows that satisfy each named condition, grouped by ``interval_start`` and ``keys``."""
    return batch.groupBy(
        interval_start(time_col, seconds).alias("interval_start"), *keys
    ).agg(*_counts(conditions))


def sum_batch_counts(batch_counts: DataFrame, *count_cols: str) -> DataFrame:
    """Sum ``count_cols`` across batches, grouping by all other columns."""
    keys = [name for name in batch_counts.columns if name not in count_cols]
    return batch_counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def stream_batch_count_by(
    stream: DataFrame,
    run: StreamRun,
    time_col: str,
    keys: Sequence[str],
    seconds: int = 1,
    **conditions: Column,
) -> DataFrame:
    """Write :func:`interval_counts` for each batch. The job is stateless and never drops late rows."""
    # Column pruning does not cross foreachBatch, so drop unused columns before the scan is planned.
    projected = stream.withColumns(conditions).select(time_col, *keys, *conditions)
    flags = {name: F.col(name) for name in conditions}
    return sum_batch_counts(
        run.deliver(
            projected,
            lambda batch: interval_counts(batch, time_col, keys, seconds, **flags),
        ),
        *conditions,
    )


def stream_running_count(stream: DataFrame, run: StreamRun, key: str) -> DataFrame:
    """Write the cumulative count ``n`` of every key after each batch."""
    return run.deliver(count_by(stream, key), mode="complete")


@dataclass(frozen=True)
class _WindowStateSpec:
    """Defines how a windowed job builds, merges and emits its state.

    ``summarise`` aggregates a batch into state rows timestamped by ``second``, and ``combine`` merges
    state rows. ``changes`` computes the batch's output from its own rows, flagged ``is_new``, and the
    stored rows within ``reach`` seconds of them.
    """

    summarise: Transform
    combine: Transform
    changes: Transform
    reach: int


def _is_window_open(
    batches: VersionedFolder,
    batch_id: int,
    version_path: str,
    event_times: DataFrame,
    max_delay: str | None,
) -> Column:
    """Return a predicate for windows that end after the watermark. With ``max_delay``, also save the max event time."""
    if not max_delay:
        return F.lit(True)
    previous_path = batches.find(batch_id - 1)
    max_time_files = (
        batches.storage.glob(f"{escape_glob(previous_path)}/newest")
        if previous_path
        else []
    )
    previous_max_time = F.lit(
        "".join(map(batches.storage.read, max_time_files))
    ).try_cast("bigint")
    max_time = event_times.agg(
        F.greatest(F.max(F.unix_micros(event_times[0])), previous_max_time)
    ).first()[0]
    batches.storage.write(f"{version_path}/newest", str(max_time))
    return F.coalesce(
        F.col("window_end")
        > F.timestamp_micros(previous_max_time) - F.lit(max_delay).cast("interval"),
        F.lit(True),
    )


def _run_stateful_stream(
    stream: DataFrame, run: StreamRun, time_col: str, state_spec: _WindowStateSpec
) -> DataFrame:
    """Commit each batch's output together with the updated state, and return the output of all batches."""
    spark = stream.sparkSession
    table = PartitionedTable(spark, run.output)
    partition_expr = F.floor(F.col("second") / SECONDS_PER_PARTITION)
    partition_radius = math.ceil(state_spec.reach / SECONDS_PER_PARTITION)

    def write_batch(batch: DataFrame, batch_id: int, version_path: str) -> None:
        batch_state = freeze(state_spec.summarise(batch))
        affected_partitions, min_second, max_second = batch_state.agg(
            F.collect_set(partition_expr), F.min("second"), F.max("second")
        ).first()
        stored_state = table.read(
            batch_state.schema,
            {
                partition + offset
                for partition in affected_partitions
                for offset in range(-partition_radius, partition_radius + 1)
            },
        )
        merged_state = state_spec.combine(
            batch_state.union(
                stored_state.filter(partition_expr.isin(affected_partitions))
            )
        )
        table.write(
            version_path,
            merged_state.withColumn("part", partition_expr),
            affected_partitions,
        )
        state_in_range = stored_state.filter(
            F.col("second").between(
                F.lit(min_second) - state_spec.reach,
                F.lit(max_second) + state_spec.reach,
            )
        )
        flagged_state = batch_state.withColumn("is_new", F.lit(True)).union(
            state_in_range.withColumn("is_new", F.lit(False))
        )
        is_open = _is_window_open(
            table.versions,
            batch_id,
            version_path,
            batch.select(time_col),
            run.max_delay,
        )
        state_spec.changes(flagged_state).filter(is_open).write.parquet(
            f"{version_path}/rows"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.versions.find(batch_id):
            table.versions.commit(
                batch_id,
                lambda version_path: write_batch(batch, batch_id, version_path),
            )

    run.each_batch(stream.dropna(subset=[time_col]), commit_batch)
    empty_df = state_spec.changes(
        state_spec.summarise(from_rows(spark, [], stream.schema)).withColumn(
            "is_new", F.lit(True)
        )
    )
    paths = [
        f"{version_path}/rows" for version_path in table.versions.versions().values()
    ]
    return spark.read.schema(empty_df.schema).parquet(*paths) if paths else empty_df


def stream_window_count(
    stream: DataFrame,
    run: StreamRun,
    windows: Windows,
    key: str,
    postprocess: Transform = lambda counts: counts,
    **conditions: Column,
) -> DataFrame:
    """Count the rows that satisfy each named condition, per window and key.

    Rows are pre-aggregated into non-overlapping panes aligned to window boundaries, then summed per window.
    Each batch writes the new totals of the windows it updated, after applying ``postprocess``.
    """
    pane_seconds = math.gcd(windows.length, windows.step)

    def count_by_pane(batch: DataFrame) -> DataFrame:
        panes = batch.groupBy(
            F.unix_seconds(interval_start(windows.time, pane_seconds)).alias("second"),
            key,
        )
        return panes.agg(*[F.count_if(name).alias(name) for name in conditions])

    def compute_window_updates(panes: DataFrame) -> DataFrame:
        by_window = panes.withColumn("end", windows.ends(F.col("second"))).groupBy(
            "end", key
        )
        totals = by_window.agg(
            F.bool_or("is_new").alias("is_new"),
            *[F.sum(name).alias(name) for name in conditions],
        )
        return postprocess(
            totals.filter("is_new").select(
                *windows.bounds(F.col("end")), key, *conditions
            )
        )

    projected = stream.withColumns(conditions).select(windows.time, key, *conditions)
    state_spec = _WindowStateSpec(
        count_by_pane,
        lambda panes: sum_batch_counts(panes, *conditions),
        compute_window_updates,
        windows.length - pane_seconds,
    )
    updates = _run_stateful_stream(projected, run, windows.time, state_spec)
    return postprocess(
        updates.groupBy(*WINDOW_COLUMNS, key).agg(
            *[F.max(name).alias(name) for name in conditions]
        )
    )


def stream_window_distinct(
    stream: DataFrame, run: StreamRun, windows: Windows, value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact number of distinct non-null values per window. Each batch writes its count deltas.

    The state has one row per value and span of consecutive windows, with a bitmask of the windows
    that contain the value. Overlapping windows therefore do not multiply the row count, and rows for
    a hot key are partially aggregated before the shuffle.
    """
    step = windows.step
    last_window_offset = (_WINDOWS_PER_SPAN - 1) * windows.step
    spans = replace(
        windows,
        length=last_window_offset + windows.length,
        slide=last_window_offset + step,
    )

    def merge_bitmasks(bitmasks: DataFrame) -> DataFrame:
        return bitmasks.groupBy("second", value_col).agg(F.bit_or("seen").alias("seen"))

    def build_window_mask(seconds_to_span_end: Column) -> Column:
        """Return a bitmask of the windows that end less than ``seconds_to_span_end`` before their span ends."""
        n_windows = F.least(
            F.greatest(F.ceil(seconds_to_span_end / step), F.lit(0)),
            F.lit(_WINDOWS_PER_SPAN),
        )
        return (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), n_windows.cast("int"))
            - 1
        )

    def compute_batch_bitmasks(batch: DataFrame) -> DataFrame:
        event_seconds = F.unix_seconds(windows.time)
        seconds_to_span_end = F.col("second") - event_seconds
        window_mask = build_window_mask(seconds_to_span_end) - build_window_mask(
            seconds_to_span_end - windows.length
        )
        return merge_bitmasks(
            batch.withColumn("second", spans.ends(event_seconds)).withColumn(
                "seen", window_mask
            )
        )

    def compute_count_deltas(bitmasks: DataFrame) -> DataFrame:
        added_mask = F.expr("bit_or(seen) ^ bit_or(if(is_new, 0, seen)) AS added")
        mask_counts = count_by(
            bitmasks.groupBy("second", value_col).agg(added_mask),
            "second",
            "added",
            name=count_col,
        )
        bits = mask_counts.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_WINDOWS_PER_SPAN - 1)))
        )
        bounds = windows.bounds(F.col("second") - F.col("bit") * step)
        return sum_batch_counts(
            bits.filter(F.getbit("added", "bit") == 1).select(*bounds, count_col),
            count_col,
        )

    projected = stream.select(windows.time, value_col).dropna()
    return sum_batch_counts(
        _run_stateful_stream(
            projected,
            run,
            windows.time,
            _WindowStateSpec(
                compute_batch_bitmasks, merge_bitmasks, compute_count_deltas, 0
            ),
        ),
        count_col,
    )
