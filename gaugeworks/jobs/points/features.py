"""Feature engineering jobs on the points."""

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions import vectors
from gaugeworks.functions.numbers import is_finite
from gaugeworks.jobs.points.inputs import (
    SLOTS_SQL,
    USABLE_SQL,
    WIDTH,
    read_all_points,
    read_labelled_points,
    select_with_point_id,
    read_valid_points,
)
from gaugeworks.learning.fitting import save_and_reload_model
from gaugeworks.learning.stages import LinearScorer, Shift
from gaugeworks.operators import features
from gaugeworks.plans.workspace import freeze, scratch_path
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.files import write_parquet

FIXED_BUCKET_SPLITS = (-0.5, 0.0, 0.5)
SUM_AND_PRODUCT_QUERY = "SELECT *, v1 + v2 AS v3, v1 * v2 AS v4 FROM __THIS__"


def _explode_vectors(points: DataFrame, **columns: Column) -> DataFrame:
    """Explode the named vector columns into one row per point and feature index."""
    exploded = F.posexplode(F.arrays_zip(*columns)).alias("slot", "entry")
    return (
        points.withColumns(columns)
        .select("point_id", exploded)
        .select("point_id", "slot", "entry.*")
    )


def numeric_binning(spark: SparkSession, tables: str) -> DataFrame:
    """Discretise the target into a binary flag, a fixed-split bucket and one of three quantile buckets."""
    points = read_all_points(spark, tables).filter(is_finite("target"))
    splits = features.compute_quantile_splits(points, "target", buckets=3)
    low, high = splits or (math.nan, math.nan)
    return points.select(
        "point_id",
        features.binarize("target", 0.5).alias("above"),
        features.bucketize("target", FIXED_BUCKET_SPLITS).alias("bucket"),
        F.lit(low).alias("low_cut"),
        F.lit(high).alias("high_cut"),
        features.bucketize("target", splits).alias("quantile_bucket"),
    )


def vector_category_index(
    spark: SparkSession, tables: str, max_categories: int = 10
) -> DataFrame:
    """Replace the values of low-cardinality features with category indices."""
    indexed, category_maps = features.index_vector(
        read_valid_points(spark, tables), "features", max_categories
    )
    log_metrics("categorical_slots", value_maps=category_maps)
    exploded = _explode_vectors(indexed, value=F.col("features"))
    return exploded.select(
        "point_id",
        "slot",
        F.col("slot").isin(list(category_maps)).alias("categorical"),
        "value",
    )


def feature_crosses(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a feature slice, its polynomial expansion, and the target's interactions with two feature groups."""
    points = read_valid_points(spark, tables).filter(is_finite("target"))
    feature_names = [f"f{i}" for i in range(1, WIDTH + 2)]
    sliced = points.withColumn(
        "assembled", features.assemble_vector(points, ["target", "features"])
    ).withColumns(
        {
            "pair": vectors.slice_vector("assembled", [1], ["f3"], feature_names),
            "target": vectors.slice_vector("assembled", [0]),
            "narrow": vectors.slice_vector("features", [0, 1, 2]),
            "wide": vectors.slice_vector("features", [3, 4, 5]),
        }
    )
    crosses = {
        "slice": F.col("pair"),
        "polynomial": vectors.polynomial_expand("pair", 2, degree=3),
        "interaction": vectors.interact(target=1, narrow=3, wide=3),
    }
    structs = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), terms.alias("terms"))
            for kind, terms in crosses.items()
        ]
    )
    terms_by_kind = sliced.select("point_id", F.inline(structs))
    return terms_by_kind.select(
        "point_id", "kind", F.posexplode("terms").alias("position", "value")
    )


def vector_row_transforms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each vector's index-weighted values, L1, L2 and max normalisations, and discrete cosine transform."""
    return _explode_vectors(
        read_valid_points(spark, tables),
        weighted=vectors.elementwise_product("features", range(WIDTH)),
        unit_l1=vectors.normalize("features", 1),
        unit_l2=vectors.normalize("features", 2),
        unit_max=vectors.normalize("features", math.inf),
        dct=vectors.dct("features", WIDTH),
    )


def feature_scaling(spark: SparkSession, tables: str) -> DataFrame:
    """Apply standard (with and without centring), min-max and max-abs scaling to the features."""
    points = read_valid_points(spark, tables)
    statistics = features.compute_feature_statistics(points, "features")
    return _explode_vectors(
        points,
        by_deviation=features.standard_scale("features", statistics),
        standardised=features.standard_scale("features", statistics, centre=True),
        min_max=features.min_max_scale("features", statistics),
        max_abs=features.max_abs_scale("features", statistics),
    )


def chi_square_feature_selection(
    spark: SparkSession, tables: str, output: str | None = None, keep: int = 1
) -> DataFrame:
    """Rank features by a chi-square test against the category and write the points with the top ``keep`` features."""
    points = read_labelled_points(spark, tables, "category")
    ranking = freeze(
        features.chi_square_select(
            points, "features", WIDTH, "label", keep, bin_width=16
        )
    )
    selected_indices = sorted(
        row["slot"] for row in ranking.filter("selected").collect()
    )
    selected_features = (
        vectors.slice_vector("features", selected_indices)
        .cast("array<double>")
        .alias("features")
    )
    category = F.col("label").cast("int").alias("category")
    write_parquet(
        select_with_point_id(points, category, selected_features),
        output or scratch_path(spark, "selected"),
    )
    return ranking


def custom_stage_scoring(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    statement: str = SUM_AND_PRODUCT_QUERY,
    own_stages: Sequence[Transformer] = (),
) -> DataFrame:
    """Score points with a saved and reloaded pipeline: SQLTransformer, ``own_stages``, Shift and LinearScorer."""
    df = read_valid_points(spark, tables).selectExpr(
        "point_id", "features[0] AS v1", "features[1] AS v2"
    )
    stages = [
        SQLTransformer(statement=statement),
        *own_stages,
        Shift("v3", "shifted"),
        LinearScorer(["shifted", "v4"], [1, -1]),
    ]
    model = save_and_reload_model(
        spark, Pipeline(stages=stages).fit(df), output or scratch_path(spark, "chain")
    )
    return model.transform(df).drop("v1", "v2")


VECTOR_CATEGORY_INDEX_SQL = f"""
WITH {SLOTS_SQL}
SELECT point_id, slot, count(DISTINCT x) OVER (PARTITION BY slot) <= 10 AS categorical,
       if(categorical, dense_rank() OVER (PARTITION BY slot ORDER BY x <> 0, x) - 1, x) AS value
FROM slots"""

FEATURE_CROSSES_SQL = f"""
WITH {USABLE_SQL},
points AS (SELECT *, features[1] AS x, features[2] AS y FROM usable WHERE isfinite(target)),
kinds AS (
    SELECT point_id, 'slice' AS kind, [x, y] AS terms FROM points
    UNION ALL SELECT point_id, 'polynomial', [x, x*x, x*x*x, y, x*y, x*x*y, y*y, x*y*y, y*y*y] FROM points
    UNION ALL SELECT point_id, 'interaction',
        flatten(list_transform(features[1:3], lambda a: list_transform(features[4:6], lambda b: target * a * b)))
    FROM points)
SELECT point_id, kind, unnest(range(len(terms)))::INT AS position, unnest(terms) AS value FROM kinds"""

VECTOR_ROW_TRANSFORMS_SQL = f"""
WITH {SLOTS_SQL}
SELECT point_id, slot, x * slot AS weighted,
       coalesce(x / nullif(sum(abs(x)) OVER point, 0), 0) AS unit_l1,
       coalesce(x / nullif(sqrt(sum(x * x) OVER point), 0), 0) AS unit_l2,
       coalesce(x / nullif(max(abs(x)) OVER point, 0), 0) AS unit_max,
       sqrt(if(slot = 0, 1, 2) / 12)
           * list_sum(list_transform(features, lambda v, j: v * cos(pi() * (j - 0.5) * slot / 12))) AS dct
FROM slots WINDOW point AS (PARTITION BY point_id)"""

FEATURE_SCALING_SQL = f"""
WITH {SLOTS_SQL},
statistics AS (
    SELECT slot, avg(x) AS mean, nullif(stddev_samp(x), 0) AS deviation, min(x) AS low, max(x) AS high,
           max(abs(x)) AS magnitude
    FROM slots GROUP BY slot)
SELECT point_id, slot, coalesce(x / deviation, 0) AS by_deviation, coalesce((x - mean) / deviation, 0) AS standardised,
       if(high = low, 0.5, (x - low) / (high - low)) AS min_max, if(magnitude = 0, 0, x / magnitude) AS max_abs
FROM slots JOIN statistics USING (slot)"""

CHI_SQUARE_FEATURE_SELECTION_SQL = f"""
WITH {SLOTS_SQL},
cells AS (
    SELECT slot, floor(x / 16) AS bin, category, count(*) AS n FROM slots WHERE category IN (0, 1, 2) GROUP BY ALL),
grid AS (
    SELECT slot, bin, category, coalesce(n, 0) AS observed,
           in_bin * in_category / sum(n) OVER (PARTITION BY slot) AS expected
    FROM (SELECT slot, bin, sum(n) AS in_bin FROM cells GROUP BY ALL)
    JOIN (SELECT slot, category, sum(n) AS in_category FROM cells GROUP BY ALL) USING (slot)
    LEFT JOIN cells USING (slot, bin, category)),
tests AS (
    SELECT slot, sum((observed - expected) ** 2 / expected) AS statistic,
           ((count(DISTINCT bin) - 1) * (count(DISTINCT category) - 1))::INT AS dof
    FROM grid GROUP BY slot)
SELECT *, row_number() OVER (ORDER BY round(statistic, 9) DESC, slot)::INT AS position, position = 1 AS selected
FROM tests"""

CUSTOM_STAGE_SCORING_SQL = f"""
WITH {USABLE_SQL}
SELECT point_id, features[1] + features[2] AS v3, features[1] * features[2] AS v4, v3 + 0.5 AS shifted,
       v4 - shifted AS raw_0, shifted - v4 AS raw_1, (raw_1 > 0)::INT AS prediction
FROM usable"""
