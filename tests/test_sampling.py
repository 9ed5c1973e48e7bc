"""Tests that samples have the expected sizes and are independent of input partitioning."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeworks.jobs import weblogs
from gaugeworks.jobs.points import samples
from gaugeworks.operators import sampling
from gaugeworks.operators.weblogs import TSV_HEADER
from tests.comparison import assert_rows_equal, read_output_lines


def test_log_sample(spark, tables, records, tmp_path):
    eligible = {
        row["line_id"]: (row["log_day"], row["line"])
        for row in records("web_log_lines")
        if row["log_format"] == "tsv"
        and row["log_day"] in weblogs.DAYS
        and row["line"] != TSV_HEADER
    }
    rows = weblogs.weblog_union_sample(
        spark, tables, str(tmp_path / "sample")
    ).collect()
    assert all(eligible[row.line_id] == (row.log_day, row.line) for row in rows)
    for day, n in Counter(day for day, _ in eligible.values()).items():
        assert abs(
            sum(row.times_drawn for row in rows if row.log_day == day) - n / 10
        ) < 5 * math.sqrt(n / 10)
    assert read_output_lines(tmp_path / "sample") == sorted(
        row.line for row in rows for _ in range(row.times_drawn)
    )


def test_fixed_size_sample(spark, tables, records):
    ids = sorted(row["point_id"] for row in records("labeled_points"))
    size = len(ids) // 10
    result = samples.sample_fixed_size(spark, tables).toPandas()
    for mode, sample in result.groupby("mode"):
        assert (
            sample.times_drawn.sum() == size
            and sample.point_id.is_unique
            and sample.point_id.isin(ids).all()
        )
        assert abs(
            sample.times_drawn[sample.point_id < ids[len(ids) // 2]].sum() - size / 2
        ) <= 2.5 * math.sqrt(size)
        assert (sample.times_drawn.max() > 1) == (mode == "with")


def test_stratified_sample(spark, tables, records, tmp_path):
    stratum_sizes = Counter(row["category"] for row in records("labeled_points"))
    sample_sizes = Counter()
    for row in samples.sample_stratified(
        spark, tables, str(tmp_path / "shares")
    ).collect():
        sample_sizes[row.method, row.category] += row.times_drawn
    for category, n in stratum_sizes.items():
        assert sample_sizes["exact", category] == -(-n // 10)
        assert (
            abs(sample_sizes["approximate", category] - n / 10)
            <= 5 * math.sqrt(n / 10) + 1
        )
    share_totals = (
        spark.read.json(str(tmp_path / "shares")).groupBy("sample").sum("share")
    )
    assert_rows_equal(
        share_totals, [("input", 1.0), ("exact", 1.0), ("approximate", 1.0)]
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("replace", [False, True])
def test_per_stratum_fractions_apply_regardless_of_partitioning(frame, replace):
    df = frame(
        "id int, kind string", *[(n, ["a", None, "unlisted"][n % 3]) for n in range(90)]
    )
    fractions = {"a": 0.1, None: 0.5}
    exact = sampling.sample_stratified_exact(df, "id", "kind", fractions, replace)
    assert_rows_equal(exact.groupBy("kind").sum("times_drawn"), [("a", 3), (None, 15)])
    assert_rows_equal(
        sampling.sample_stratified_exact(
            df.repartition(3), "id", "kind", fractions, replace
        ),
        exact,
    )
    assert (
        sampling.sample_stratified(df, "id", "kind", fractions, replace)
        .where("kind = 'unlisted'")
        .isEmpty()
    )


@pytest.mark.parametrize("mean", [0.1, 3.0, 800.0])
def test_draw_counts_with_replacement_are_poisson_distributed(spark, mean):
    n = 20_000
    sample = sampling.sample_fraction(spark.range(n), "id", mean, replace=True)
    total, sum_of_squares = sample.agg(
        F.sum("times_drawn"), F.sum(F.pow("times_drawn", 2))
    ).first()
    assert total / n == pytest.approx(mean, abs=5 * math.sqrt(mean / n))
    assert sum_of_squares / n - (total / n) ** 2 == pytest.approx(mean, rel=0.1)


def test_class_split(spark, tables, records, tmp_path):
    sizes = Counter(
        row["category"]
        for row in records("labeled_points")
        if row["category"] is not None
    )
    report = samples.class_split_report(spark, tables, str(tmp_path / "sets"))
    expected = [
        (category, index, n, n / sizes.total())
        for index, (category, n) in enumerate(sorted(sizes.items()))
    ]
    assert_rows_equal(
        report.select("category", "class_index", "n_points", "share"), expected
    )
    assert report.where(
        "abs(n_test - 0.2 * n_points) > 2 * sqrt(n_points) + 1"
    ).isEmpty()
    output_counts = (
        spark.read.parquet(str(tmp_path / "sets"))
        .groupBy("class_index")
        .agg(F.expr("count_if(held_out = 'false')"), F.count("*"))
    )
    assert_rows_equal(
        output_counts, report.select("class_index", "n_train", "n_points")
    )


def test_random_normal_vectors(spark, tables):
    draws = (
        samples.random_normal_vectors(spark, tables).toPandas()[["z0", "z1"]].to_numpy()
    )
    n = len(draws)
    moment_errors = [
        *draws.mean(axis=0),
        *(draws.std(axis=0) - 1),
        np.corrcoef(draws.T)[0, 1],
    ]
    assert (
        np.abs(moment_errors).max() < 5 / math.sqrt(n)
        and len(np.unique(draws, axis=0)) == n
    )
    for column in draws.T:
        expected_cdf = [math.erfc(-z / math.sqrt(2)) / 2 for z in np.sort(column)]
        assert np.abs(expected_cdf - np.arange(n) / n).max() < 2.5 / math.sqrt(n)
