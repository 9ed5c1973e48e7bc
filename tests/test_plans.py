"""Tests for query plan properties that determine whether a job scales."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugeworks.jobs import surveys, weblogs
from gaugeworks.jobs.points import geometry
from gaugeworks.operators.joins import equi_join
from gaugeworks.plans import shaping, skew
from tests.comparison import assert_rows_equal, max_partition_rows, physical_plan


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 90_000, numPartitions=9).withColumn("key", key)


def test_predicate_pushdown_and_column_pruning(spark, tables, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(weblogs.access_log_stats(spark, tables))
    assert (
        "EqualTo(log_format,combined)" in plan
        and "struct<log_format:string,line:string>" in plan
    )
    assert (
        physical_plan(surveys.survey_group_report(spark, tables)).count(
            "regexp_extract_all"
        )
        == 1
    )
    assert "TakeOrderedAndProject" in physical_plan(
        geometry.euclidean_nearest_points(spark, tables)
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_aqe_splits_skewed_join_partitions(hot_rows, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    key_counts = hot_rows.groupBy("key").count()
    for joined in (
        hot_rows.join(skew.allow_skew_split(key_counts), "key"),
        equi_join(
            hot_rows.selectExpr("id AS other"), hot_rows, {"other": "key"}, "full"
        ),
    ):
        joined.collect()
        assert "skew=true" in physical_plan(joined)


@pytest.mark.usefixtures("like_a_cluster")
def test_salting_reduces_join_skew(hot_rows, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    salter = skew.JoinSalter(hot_rows, "key")
    joined = salter.deal(hot_rows).join(
        salter.copy(hot_rows.groupBy("key").count()), salter.join_keys
    )
    assert (
        salter.hot == [0]
        and joined.count() == 90_000
        and max_partition_rows(joined) < 20_000
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (1_000, False)])
def test_lookup_is_broadcast_only_below_size_threshold(
    hot_rows, frame, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    joined = hot_rows.join(
        skew.broadcast_if_small(frame("key bigint, note string", (0, "x" * 2_000))),
        "key",
    )
    assert (
        "Broadcast" in physical_plan(joined)
    ) == is_broadcast and joined.count() == 30_000


def test_long_range_is_expanded_across_partitions(frame):
    ranges = frame("first int, last int", (1, 10_000), (5, 4))
    expanded = shaping.expand_ranges(ranges, "first", "last", "n", rows_per_range=99)
    assert_rows_equal(expanded, [(n,) for n in range(1, 10_001)])
    assert max_partition_rows(expanded) < 2500


def test_spread_repartitions_only_inputs_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, numPartitions=cores)
    assert (
        shaping.spread(df) is df
        and shaping.spread(df.coalesce(1)).rdd.getNumPartitions() == cores
    )


def test_spread_repartitions_file_with_single_row_group(spark, settings, tmp_path):
    settings({"spark.sql.files.openCostInBytes": "1024"})
    pq.write_table(pa.table({"n": range(100_000)}), tmp_path / "numbers.parquet")
    df = spark.read.parquet(str(tmp_path))
    cores = spark.sparkContext.defaultParallelism
    assert max_partition_rows(df) == 100_000
    assert max_partition_rows(shaping.spread(df)) <= 100_000 // cores + 1


def test_partition_count_scales_with_row_count_within_bounds(spark, settings):
    settings({"spark.sql.shuffle.partitions": "2000"})
    partition_counts = [
        shaping.partitions_for_rows(spark.range(n), rows_per_task=10)
        for n in (1, 10_000, 10**6)
    ]
    assert partition_counts == [spark.sparkContext.defaultParallelism, 1000, 2000]
