"""Jobs that load, sample and split the points dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.draws import Seed
from gaugeworks.functions.vectors import sparse_entries
from gaugeworks.jobs.points.inputs import read_all_points
from gaugeworks.operators import sampling
from gaugeworks.operators.metrics import class_distribution
from gaugeworks.operators.relational import union_tagged
from gaugeworks.plans.shaping import spread
from gaugeworks.plans.skew import broadcast_if_small
from gaugeworks.plans.workspace import freeze, scratch_path
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.vector_text import (
    highest_index,
    parse_libsvm,
    write_sparse_vectors,
)


def libsvm_load(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write valid LIBSVM lines as sparse vectors, read them back and return their exploded entries."""
    lines = read_all_points(spark, tables).select("point_id", "sparse_line")
    parsed_df = freeze(parse_libsvm(spread(lines), "sparse_line"))
    n_invalid, vector_size = parsed_df.agg(
        F.count_if(~F.col("valid")), highest_index()
    ).first()
    log_metrics("libsvm_lines", n_invalid=n_invalid)
    output = output or scratch_path(spark, "sparse-vectors")
    vectors = write_sparse_vectors(
        parsed_df.filter("valid").drop("valid"), vector_size, output
    )
    n_features = F.unwrap_udt("features")["size"].alias("n_features")
    exploded_df = vectors.select(
        "point_id", "label", n_features, F.inline_outer(sparse_entries("features"))
    )
    return exploded_df.select(
        "point_id", "slot", F.col("label").alias("line_label"), "value", "n_features"
    )


def sample_fixed_size(spark: SparkSession, tables: str, seed: Seed = 0) -> DataFrame:
    """Draw fixed-size samples of 10% of the points (rounded down), with and without replacement."""
    point_ids = read_all_points(spark, tables).select("point_id")
    sample_size = point_ids.count() // 10
    samples = {
        mode: sampling.sample_n(
            point_ids, "point_id", sample_size, mode == "with", seed
        )
        for mode in ("with", "without")
    }
    return union_tagged("mode", **samples)


def sample_stratified(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    fractions: sampling.Fractions = 0.1,
    seed: Seed = 0,
) -> DataFrame:
    """Draw exact and approximate samples stratified by category, with replacement.

    Category proportions in the input and in both samples are written to ``output`` as JSON Lines.
    """
    points = read_all_points(spark, tables).select("point_id", "category")
    samples = {
        "exact": freeze(
            sampling.sample_stratified_exact(
                points, "point_id", "category", fractions, True, seed
            )
        ),
        "approximate": sampling.sample_stratified(
            points, "point_id", "category", fractions, True, seed
        ),
    }
    output = output or scratch_path(spark, "stratum-shares")
    sampling.stratum_shares(
        "category", input=points.withColumn("times_drawn", F.lit(1)), **samples
    ).write.json(output)
    log_metrics("stratum_shares", written_to=output)
    return union_tagged("method", **samples)


def class_split_report(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    test_fraction: float = 0.2,
    seed: Seed = 0,
) -> DataFrame:
    """Count each category in a random split, and write both sets with class indices, partitioned by ``held_out``."""
    labelled_df = (
        read_all_points(spark, tables)
        .dropna(subset=["category"])
        .select("point_id", "category", "features")
    )
    split_df = sampling.split_train_test(
        labelled_df, "point_id", test_share=test_fraction, seed=seed
    )
    class_counts = class_distribution(
        split_df, "category", n_train=~F.col("held_out"), n_test=F.col("held_out")
    )
    indexed_df = split_df.join(
        broadcast_if_small(class_counts.select("category", "class_index")), "category"
    )
    indexed_df.write.partitionBy("held_out").parquet(
        output or scratch_path(spark, "split")
    )
    return class_counts.withColumnRenamed("n", "n_points")


def random_normal_vectors(
    spark: SparkSession, tables: str, vector_size: int = 2, seed: Seed = 0
) -> DataFrame:
    """Generate a reproducible standard normal vector for each point."""
    return sampling.random_normal_table(
        read_all_points(spark, tables), "point_id", vector_size, seed
    )


LIBSVM_LOAD_SQL = """
WITH parsed AS (
    SELECT point_id, split_part(ltrim(sparse_line, ' '), ' ', 1)::DOUBLE AS line_label,
           list_transform(regexp_extract_all(sparse_line, '([0-9]+):', 1),
                          lambda i: coalesce(try_cast(i AS INT), 0)) AS indices,
           regexp_extract_all(sparse_line, ':([^ ]+)', 1)::DOUBLE[] AS numbers
    FROM labeled_points
    WHERE regexp_full_match(sparse_line, ' *-?[0-9]+([.][0-9]+)?( +[0-9]+:-?[0-9]+([.][0-9]+)?)* *')),
valid AS (SELECT * FROM parsed WHERE indices = list_sort(list_distinct(indices)) AND NOT list_contains(indices, 0))
SELECT point_id, unnest(if(indices = [], [NULL], indices)) - 1 AS slot, line_label, unnest(numbers) AS value,
       (SELECT coalesce(max(list_max(indices)), 0) FROM valid) AS n_features
FROM valid"""
