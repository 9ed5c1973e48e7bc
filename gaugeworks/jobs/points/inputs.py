"""Input helpers for the points jobs. A point is valid if all of its features are present and finite."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import is_finite
from gaugeworks.functions.vectors import is_valid_vector
from gaugeworks.operators.sampling import split_train_test
from gaugeworks.sources.tables import read_table

Reader = Callable[[SparkSession, str, str], DataFrame]

# Number of features per point, followed by how many of the leading features are unit-scale and continuous.
WIDTH = 12
UNIT_SCALE_SLOTS = 3
CONTINUOUS_SLOTS = 8

CLASSES = {"label": (0, 1), "category": (0, 1, 2)}
N_CATEGORIES = len(CLASSES["category"])

USABLE_SQL = """usable AS (
    SELECT * FROM labeled_points WHERE len(features) = 12 AND len(list_filter(features, lambda x: isfinite(x))) = 12)"""
SLOTS_SQL = f"""{USABLE_SQL},
slots AS (SELECT *, unnest(features) AS x, unnest(range(12))::INT AS slot FROM usable)"""


def read_all_points(
    spark: SparkSession, tables: str, read: Reader = read_table
) -> DataFrame:
    """Read the unfiltered points table. Throughout this module, ``read`` can be a batch or streaming reader."""
    return read(spark, tables, "labeled_points")


def read_valid_points(
    spark: SparkSession, tables: str, read: Reader = read_table
) -> DataFrame:
    """Read the points that have a valid feature vector, keeping all columns."""
    return read_all_points(spark, tables, read).filter(
        is_valid_vector("features", WIDTH)
    )


def _select_features(
    points: DataFrame, width: int, *extra_columns: Column
) -> DataFrame:
    features = F.col("features") if width == WIDTH else F.slice("features", 1, width)
    return points.select(
        F.col("point_id").alias("id"), features.alias("features"), *extra_columns
    )


def feature_rows(
    spark: SparkSession, tables: str, width: int = WIDTH, read: Reader = read_table
) -> DataFrame:
    """Read valid points as ``id`` and ``features``, keeping the first ``width`` features."""
    return _select_features(read_valid_points(spark, tables, read), width)


def read_labelled_points(
    spark: SparkSession,
    tables: str,
    label_col: str,
    width: int = WIDTH,
    read: Reader = read_table,
) -> DataFrame:
    """Read points like :func:`feature_rows`, adding ``label_col`` as ``label`` and dropping invalid labels."""
    has_valid_label = (
        F.col(label_col).isin(*CLASSES[label_col])
        if label_col in CLASSES
        else is_finite(label_col)
    )
    labelled = read_valid_points(spark, tables, read).filter(has_valid_label)
    return _select_features(
        labelled, width, F.col(label_col).cast("double").alias("label")
    )


class TrainTestSplit(NamedTuple):
    """The full dataset with a ``held_out`` flag, and its training subset."""

    points: DataFrame
    train: DataFrame


def train_test_split(df: DataFrame, test_fraction: float) -> TrainTestSplit:
    """Hold out a reproducible random fraction of the rows as a test set."""
    flagged = split_train_test(df, "id", test_share=test_fraction)
    return TrainTestSplit(flagged, flagged.filter("NOT held_out").drop("held_out"))


def select_with_point_id(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``id`` as ``point_id``, followed by the given columns."""
    return df.select(F.col("id").alias("point_id"), *columns)
