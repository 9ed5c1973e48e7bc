"""Online learning jobs that read the points table as a stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.jobs.points.inputs import (
    UNIT_SCALE_SLOTS,
    WIDTH,
    Reader,
    TrainTestSplit,
    feature_rows,
    train_test_split,
    read_labelled_points,
    select_with_point_id,
)
from gaugeworks.operators.aggregates import count_by
from gaugeworks.plans.workspace import scratch_path
from gaugeworks.sources.files import from_rows
from gaugeworks.sources.tables import read_table, stream_table
from gaugeworks.streaming.online import (
    OnlineModel,
    StreamingKMeans,
    StreamingLinearRegression,
    StreamingLogisticRegression,
)
from gaugeworks.streaming.runs import StreamRun
from gaugeworks.streaming.sources import replay

TEST_FRACTION = 0.2


def _train(model: OnlineModel, df: DataFrame, batches: int) -> None:
    """Train the model on micro-batches assigned by row id, so batching is independent of the file layout."""
    run = StreamRun.fresh(df.sparkSession)
    for stream in replay(df, "id", batches):
        model.train_on(stream, run)


def stream_kmeans(
    spark: SparkSession, tables: str, k: int = 3, batches: int = 3
) -> DataFrame:
    """Train streaming k-means and return the centroids, with cluster sizes from scoring a second stream."""
    model = StreamingKMeans(spark, scratch_path(spark, "centres"), WIDTH, k)
    read_points = partial(feature_rows, spark, tables, WIDTH)
    _train(model, read_points(read_table), batches)
    assignments = model.predict_on(read_points(stream_table), StreamRun.fresh(spark))
    sizes = dict(count_by(assignments, "prediction").collect())
    state = model.state()
    clusters = enumerate(zip(state["centres"].tolist(), state["weights"]))
    rows = [
        (cluster, centroid, weight, sizes.get(cluster, 0))
        for cluster, (centroid, weight) in clusters
    ]
    return from_rows(
        spark,
        rows,
        "cluster int, centre array<double>, weight double, n_nearest bigint",
    )


def _train_and_score(
    spark: SparkSession,
    tables: str,
    model_cls: type[OnlineModel],
    label_col: str,
    batches: int,
) -> DataFrame:
    model = model_cls(spark, scratch_path(spark, "weights"), UNIT_SCALE_SLOTS)

    def read_and_split(read: Reader) -> TrainTestSplit:
        return train_test_split(
            read_labelled_points(spark, tables, label_col, model.width, read),
            TEST_FRACTION,
        )

    _train(model, read_and_split(read_table).train, batches)
    scored = model.predict_on(
        read_and_split(stream_table).points, StreamRun.fresh(spark)
    )
    weight_columns = [
        F.lit(weight).alias(f"w{i}")
        for i, weight in enumerate(model.state()["weights"].tolist())
    ]
    return select_with_point_id(scored, "held_out", *weight_columns, "prediction")


def stream_linear_regression(
    spark: SparkSession, tables: str, batches: int = 3
) -> DataFrame:
    """Predict the target with a linear regression trained incrementally on 80% of the points."""
    return _train_and_score(spark, tables, StreamingLinearRegression, "target", batches)


def stream_logistic_regression(
    spark: SparkSession, tables: str, batches: int = 3
) -> DataFrame:
    """Predict the label with a logistic regression trained incrementally on 80% of the points."""
    return _train_and_score(
        spark, tables, StreamingLogisticRegression, "label", batches
    )
