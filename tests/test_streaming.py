"""Check that streaming results across micro-batches, restarts and replays match a single-batch run."""

import math
import os
import random
import time
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugeworks.jobs import clickstream
from gaugeworks.jobs.messages import stream_message_counts
from gaugeworks.jobs.points import online
from gaugeworks.operators.aggregates import explode_words
from gaugeworks.session import CLUSTER_SETTINGS
from gaugeworks.sources.files import from_rows
from gaugeworks.sources.tables import stream_table
from gaugeworks.sources.versions import PartitionedTable
from gaugeworks.streaming import clicks, sources, words
from gaugeworks.streaming.counts import (
    SECONDS_PER_PARTITION,
    Windows,
    stream_running_count,
)
from gaugeworks.streaming.experiments import (
    ExperimentConfig,
    interval_moments,
    stream_ab_test,
    welch_by_interval,
)
from gaugeworks.streaming.online import (
    StreamingKMeans,
    StreamingLinearRegression,
    StreamingLogisticRegression,
)
from gaugeworks.streaming.runs import StreamRun, read_batches
from tests.comparison import assert_rows_equal
from tests.points import student_t_p_value, usable
from tests.streams import FileStreamSource, delete_last_commit

LINE_SCHEMA = "sent_at timestamp, line string"
PAGE_VIEW_SCHEMA = "viewed_at timestamp, status int, zip_code int, user_id bigint"
TRIAL_SCHEMA = "at timestamp, treated boolean, value double"


def at(seconds: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(seconds=seconds)


def run_with_restarts(
    job, source: FileStreamSource, run: StreamRun, *batches: list[tuple]
):
    """Run the job once per batch, simulating a crash between write and commit, and return the final result."""
    for batch in batches:
        result = job(source.put(*batch), run)
        delete_last_commit(run)
    return result


LATE_LINES = [(at(3), "a x x")], [(at(0.5), "x hello"), (at(3.9), "x a")]
WORD_CASES = {
    "per second": (
        words.stream_batch_word_count,
        [(at(0), "x", 1), (at(0), "hello", 1), (at(3), "x", 3), (at(3), "a", 2)],
    ),
    "running": (
        lambda lines, run: stream_running_count(explode_words(lines), run, "word"),
        [("a", 2), ("x", 4), ("hello", 1)],
    ),
    "blocklist": (
        lambda lines, run: words.stream_blocklist_count(lines, run, ["a", "hello"]),
        [(at(0), "x", 1, 3), (at(3), "x", 3, 3)],
    ),
    "seeded": (
        lambda lines, run: words.stream_seeded_count(
            lines,
            run,
            from_rows(
                lines.sparkSession, [("a", 7), ("b", 1)], "word string, n bigint"
            ),
        ),
        [("a", 8), ("a", 9), ("hello", 1), ("x", 1), ("x", 2), ("x", 3), ("x", 4)],
    ),
    "tumbling": (
        partial(words.stream_window_word_count, length=4),
        [(at(0), at(4), word, n) for word, n in (("a", 2), ("x", 4), ("hello", 1))],
    ),
    "sql": (
        lambda lines, run: words.stream_batch_sql(
            lines, run, "SELECT count(*) AS n FROM words"
        ),
        [(3,), (4,)],
    ),
    "union": (
        lambda lines, run: words.stream_union_grep([lines, lines], run, "ell"),
        [(at(0), 2, 2), (at(3), 4, 0)],
    ),
}


@pytest.mark.parametrize("case", WORD_CASES)
def test_word_streams_resume_from_checkpoint(spark, tmp_path, run, case):
    job, expected = WORD_CASES[case]
    assert_rows_equal(
        run_with_restarts(
            job, FileStreamSource(spark, tmp_path, LINE_SCHEMA), run, *LATE_LINES
        ),
        expected,
    )


def test_active_users_are_deduplicated_across_batches(spark, tmp_path, run):
    batches = (
        [(at(0), 200, 1, 7), (at(0), 200, 1, 7)],
        [(at(1), 200, 1, 7), (at(1), 200, 1, None)],
        [(at(0), 200, 1, 8), (at(0), 200, 1, 7)],
    )
    job = partial(clicks.active_users, windows=Windows("viewed_at", 3, 2))
    actual = run_with_restarts(
        job, FileStreamSource(spark, tmp_path, PAGE_VIEW_SCHEMA), run, *batches
    )
    assert_rows_equal(actual, [(at(-1), at(2), 2), (at(1), at(4), 1)])


def test_active_users_handles_out_of_order_events_with_cluster_settings(
    spark, tmp_path, run, settings
):
    settings(CLUSTER_SETTINGS)
    rng = random.Random(0)
    views = [(rng.randrange(400) / 4, rng.randrange(12)) for _ in range(90)]
    users_by_window = {
        end: {user for second, user in views if end - 15 <= second < end}
        for end in range(0, 120, 2)
    }
    batches = [
        [(at(second), 200, 1, user) for second, user in views[batch_id::3]]
        for batch_id in range(3)
    ]
    actual = run_with_restarts(
        clicks.active_users,
        FileStreamSource(spark, tmp_path, PAGE_VIEW_SCHEMA),
        run,
        *batches,
    )
    assert_rows_equal(
        actual,
        [
            (at(end - 15), at(end), len(users))
            for end, users in users_by_window.items()
            if users
        ],
    )


def test_error_rate_of_exactly_five_percent_does_not_alert(spark, tmp_path, run):
    batches = [(at(0), 404, 1, 7), (at(0), 404, None, 7)], [(at(1), 200, 1, 7)] * 19 + [
        (at(1), 200, None, 7)
    ] * 18
    actual = run_with_restarts(
        lambda views, run: clicks.error_rate(views, run, Windows("viewed_at", 2)),
        FileStreamSource(spark, tmp_path, PAGE_VIEW_SCHEMA),
        run,
        *batches,
    )
    assert_rows_equal(
        actual,
        [
            (at(0), at(2), 1, 20, 1, 0.05, False),
            (at(0), at(2), None, 19, 1, 1 / 19, True),
        ],
    )


def test_max_delay_drops_late_events(spark, tmp_path, run):
    source = FileStreamSource(spark, tmp_path, PAGE_VIEW_SCHEMA)
    watermarked_run = replace(run, max_delay="10 seconds")
    for second, user in ((0, 1), (100, 2), (0, 3)):
        actual = clicks.active_users(
            source.put((at(second), 200, 1, user)),
            watermarked_run,
            Windows("viewed_at", 2),
        )
    assert_rows_equal(actual, [(at(0), at(2), 1), (at(100), at(102), 1)])


@pytest.mark.parametrize("job", [clicks.error_rate, clicks.active_users])
def test_batch_reads_and_writes_only_affected_partitions(
    spark, tmp_path, run, monkeypatch, job
):
    folders, n_read = PartitionedTable.folders, []
    monkeypatch.setattr(
        PartitionedTable,
        "folders",
        lambda *args: n_read.append(len(folders(*args))) or folders(*args),
    )
    source = FileStreamSource(spark, tmp_path, PAGE_VIEW_SCHEMA)
    batches = [
        [
            (at(n * SECONDS_PER_PARTITION + offset), 200 + n, 1, n % 3)
            for offset in (-9, -1, 0, 7)
        ]
        for n in range(7)
    ]
    batches.append(
        [
            (at(SECONDS_PER_PARTITION - 3), 200, 1, 5),
            (at(SECONDS_PER_PARTITION), 200, 1, 1),
        ]
    )
    for batch in batches:
        source.put(*batch)
    incremental_df = job(source.stream(), run)
    n_written = [
        len(list(version.glob("*/parts/part=*")))
        for version in Path(run.output).glob("0*")
    ]
    assert len(n_written) == 8 and max(n_written) <= 2 and max(n_read) <= 4
    assert not Path(run.checkpoint, "state").exists()
    single_batch_stream = FileStreamSource(
        spark, tmp_path / "at once", PAGE_VIEW_SCHEMA
    ).put(*sum(batches, []))
    assert_rows_equal(incremental_df, job(single_batch_stream, StreamRun.fresh(spark)))


OLD_FILE_SOURCES = {
    "table": lambda spark, path: stream_table(spark, str(path.parent), "documents"),
    "records": lambda spark, path: sources.stream_files(
        spark, str(path), "text string"
    ),
    "lines": lambda spark, path: sources.stream_text_files(spark, str(path)),
    "whole": lambda spark, path: sources.stream_whole_files(spark, str(path)),
}


@pytest.mark.parametrize("source", OLD_FILE_SOURCES)
def test_reads_new_file_with_old_modification_time(spark, tmp_path, run, source):
    input_dir = tmp_path / "documents.parquet"
    input_dir.mkdir()
    for age_days in (0, 31):
        path = input_dir / str(age_days)
        if source in ("lines", "whole"):
            path.write_text("text")
        else:
            pq.write_table(pa.table({"text": ["text"]}), path)
        os.utime(path, (time.time() - 86_400 * age_days,) * 2)
        output_df = run.deliver(OLD_FILE_SOURCES[source](spark, input_dir))
    assert output_df.count() == 2


def test_rejects_output_path_owned_by_another_checkpoint(spark, tmp_path, run):
    stream = FileStreamSource(spark, tmp_path, "n int").put((1,))
    run.deliver(stream)
    with pytest.raises(ValueError, match="another checkpoint"):
        replace(run, checkpoint=str(tmp_path / "other")).deliver(stream)


def test_reads_only_committed_batches(spark, tmp_path, run, frame):
    source = FileStreamSource(spark, tmp_path, "n int")
    for n in (10, 20):
        run.deliver(source.put((n,)))
    frame("n int", 30).write.parquet(f"{run.output}/0000000002/unfinished/rows")
    assert_rows_equal(read_batches(spark, run.output), [(10, 0), (20, 1)])
    assert_rows_equal(read_batches(spark, run.output, numbers=range(1, 5)), [(20, 1)])


def test_partitioned_table_stream_includes_partition_column(spark, frame, tmp_path):
    messages_df = frame("topic string, sent_at timestamp", ("a", at(0)), ("b", at(1)))
    messages_df.write.partitionBy("topic").parquet(f"{tmp_path}/topic_messages.parquet")
    assert_rows_equal(
        stream_message_counts(spark, str(tmp_path)), [(at(0), "a", 1), (at(0), "b", 1)]
    )


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="page_views"):
        clickstream.stream_page_counts(spark, str(tmp_path))


@pytest.mark.parametrize(("length", "slide"), [(5, 6), (0, None), (5, 0)])
def test_rejects_invalid_window_length_or_slide(length, slide):
    with pytest.raises(ValueError, match="slide"):
        Windows("sent_at", length, slide)


def test_kafka_and_socket_sources_without_connecting(spark, frame):
    assert sources.kafka_options("host:1", "a.*", "subscribePattern") == {
        "kafka.bootstrap.servers": "host:1",
        "subscribePattern": "a.*",
        "startingOffsets": "earliest",
    }
    kafka_df = frame(
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
        ("t", 1, 2, at(0), b"hi"),
        ("t", 1, 3, at(0), b"\xff"),
    )
    assert_rows_equal(
        sources.message_lines(sources.as_messages(kafka_df)), [("t", 1, 2, at(0), "hi")]
    )
    assert sources.stream_lines(spark, "socket://localhost:9").columns == [
        "line",
        "sent_at",
    ]


def _reference_welch_test(control, treated) -> tuple:
    if min(len(control), len(treated)) < 2:
        return None, None, None
    a, b = (np.var(values, ddof=1) / len(values) for values in (control, treated))
    t = float((np.mean(treated) - np.mean(control)) / math.sqrt(a + b))
    dof = float(
        (a + b) ** 2 / (a * a / (len(control) - 1) + b * b / (len(treated) - 1))
    )
    return t, dof, round(student_t_p_value(t, dof), 6)


def test_ab_test_matches_reference_welch_test(spark, tables, records, reports):
    views = pd.DataFrame(records("page_views")).dropna(
        subset=["treated", "dwell_seconds"]
    )
    interval_starts = views.viewed_at.dt.floor("5s")
    values = views.dwell_seconds.to_numpy()
    is_treated = views.treated.to_numpy(bool)
    rows = []
    for start in sorted(interval_starts.unique()):
        control, treated = (
            values[(interval_starts <= start) & (is_treated == group)]
            for group in (False, True)
        )
        rows.append(
            (
                start.to_pydatetime(),
                len(control),
                len(treated),
                *_reference_welch_test(control, treated),
            )
        )
    stop_index = next(
        n
        for n, row in enumerate(rows)
        if n == 99 or (row[-1] is not None and row[-1] < 0.05)
    )
    expected = [(*row, n == stop_index) for n, row in enumerate(rows)]
    assert_rows_equal(
        clickstream.stream_ab_test(spark, tables), expected, tolerance=1.1e-6
    )
    assert reports["ab_test"][-1]["n_control"] == rows[-1][1]


def test_ab_test_with_zero_variance_warmup_and_sliding_window(frame):
    values = [
        (0, 99.0, 5.0),
        (5, 0.1, 0.7),
        (5, 0.1, 0.7),
        (5, 0.1, 0.7),
        (10, 0.1, 0.7),
        (15, 1.0, 4.0),
        (15, 2.0, 6.0),
    ]
    trials = frame(
        TRIAL_SCHEMA,
        *[
            (at(second), group, pair[group])
            for second, *pair in values
            for group in (False, True)
        ],
    )
    actual = welch_by_interval(
        interval_moments(trials, "at", "treated", "value", 5),
        ExperimentConfig(peace=1, window=2, max_intervals=2),
    )
    null_stats = None, None, None
    last_stats = _reference_welch_test([0.1, 1.0, 2.0], [0.7, 4.0, 6.0])
    assert_rows_equal(
        actual,
        [
            (at(5), 3, 3, *null_stats, False),
            (at(10), 4, 4, *null_stats, True),
            (at(15), 3, 3, *last_stats, False),
        ],
    )


def test_unbounded_ab_test_terminates_at_stop_condition(spark, tmp_path, run):
    stream = FileStreamSource(spark, tmp_path, TRIAL_SCHEMA).put(
        *[
            (at(0), group, 100.0 * group + n)
            for group in (False, True)
            for n in range(3)
        ]
    )
    unbounded_run = StreamRun(run.checkpoint, run.output, interval="1 second")
    assert (
        stream_ab_test(
            stream, unbounded_run, "at", "treated", "value", end_at_stop=True
        )
        .first()
        .is_stop
    )


def test_online_kmeans(spark, tables, records):
    x = usable(records).x
    actual = online.stream_kmeans(spark, tables).toPandas()
    centroids = np.stack(actual.centre)
    distances = np.square(x[:, None] - centroids).sum(axis=2)
    assert (
        actual.weight.sum() == len(x)
        and actual.n_nearest.tolist() == np.bincount(distances.argmin(axis=1)).tolist()
    )
    np.testing.assert_allclose(actual.weight @ centroids, x.sum(axis=0))
    assert distances.min(axis=1).mean() < 0.9 * x.var(axis=0).sum()


def test_online_model_is_independent_of_input_file_layout(spark, tmp_path, monkeypatch):
    points = pa.table(
        {
            "point_id": range(90),
            "features": np.random.default_rng(0).normal(size=(90, 12)).tolist(),
        }
    )
    learn = StreamingKMeans.learn
    batch_sizes = []
    models = []
    monkeypatch.setattr(
        StreamingKMeans,
        "learn",
        lambda *args: (batch_sizes.append(args[1].count()), learn(*args)),
    )
    for end_offsets in ([90], [0, 90, 90], [0, 5, 5, 40, 41, 80, 90]):
        table_dir = tmp_path / str(len(end_offsets)) / "labeled_points.parquet"
        table_dir.mkdir(parents=True)
        for file_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            pq.write_table(points[start:end], table_dir / f"{file_index}.parquet")
        models.append(online.stream_kmeans(spark, str(table_dir.parent)).collect())
        assert_rows_equal(models[-1], models[0])
    assert batch_sizes == batch_sizes[:3] * 3 and all(batch_sizes)


def test_online_linear_regression_matches_least_squares(spark, tables, records):
    points = usable(records, "target")
    actual = points.aligned(online.stream_linear_regression(spark, tables), 0.2)
    x = points.x[:, :3]
    weights = np.linalg.lstsq(x[~actual.held_out], points.y[~actual.held_out])[0]
    np.testing.assert_allclose(actual.loc[0, ["w0", "w1", "w2"]].tolist(), weights)
    np.testing.assert_allclose(actual.prediction, x @ weights, atol=1e-9)


def test_online_logistic_regression(spark, tables, records):
    points = usable(records, "label")
    actual = points.aligned(online.stream_logistic_regression(spark, tables), 0.2)
    assert (
        actual.prediction
        == ((points.x[:, :3] * actual[["w0", "w1", "w2"]]).sum(axis=1) > 0)
    ).all()
    assert (actual.prediction == points.y)[actual.held_out].mean() >= 0.8


@pytest.mark.parametrize(
    "kind", [StreamingLinearRegression, StreamingLogisticRegression, StreamingKMeans]
)
def test_model_update_is_idempotent_on_batch_replay(spark, tmp_path, run, kind):
    source = FileStreamSource(spark, tmp_path, "features array<double>, label double")
    kind(spark, run.output, 1).train_on(source.put(([1e3], 1.0), ([-2e3], 0.0)), run)
    state_before = kind(spark, run.output, 1).state()
    delete_last_commit(run)
    restarted_model = kind(spark, run.output, 1)
    restarted_model.train_on(source.stream(), run)
    np.testing.assert_equal(restarted_model.state(), state_before)
    assert (state_before["weights"] > 0).all()


def test_decay_downweights_earlier_batches(spark, frame, run):
    model = StreamingKMeans(spark, run.output, width=1, k=1, decay=0.5)
    for batch_id, batch in enumerate([([0.0], [0.0]), ([6.0],)]):
        model.learn(frame("features array<double>", *batch), batch_id)
    np.testing.assert_equal(model.state(), {"centres": [[3.0]], "weights": [2.0]})


def test_replay_delivers_rows_exactly_once_across_batches(spark, run):
    for stream in sources.replay(spark.range(100), "id", deliveries=3):
        output_df = run.deliver(stream)
    assert_rows_equal(output_df, spark.range(100))
    assert len(list(Path(run.output).iterdir())) == 3
