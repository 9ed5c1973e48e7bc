"""Matrix factorisation with ALS. The input has one ``rating`` per ``(user_id, item_id)`` pair."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import double_array
from gaugeworks.functions.vectors import array_sum
from gaugeworks.learning.fitting import NoTrainingData, get_num_training_partitions
from gaugeworks.operators.ordering import with_row_number
from gaugeworks.plans.shaping import shuffle_partitions
from gaugeworks.plans.skew import broadcast_if_small
from gaugeworks.plans.workspace import freeze, ensure_checkpoint_dir

USERS_PER_TILE = 50_000
ITEMS_PER_TILE = 8_192
_FEWEST_LOTS = 16
_SCORES_AT_ONCE = 1 << 21
_ROUNDING_MARGIN = 1e-9
_SCORED = pa.schema(
    {"user_id": pa.int64(), "item_id": pa.int64(), "score": pa.float64()}
)

_KEYS = ("user_id", "item_id")
# Number of ratings equivalent to one feature row when sizing partitions.
_RATINGS_PER_ROW = 5
# Cap the block count because every ALS task keeps a buffer per (user block, item block) pair.
_MOST_BLOCKS = 2_000


@dataclass(frozen=True)
class Factors:
    """Latent factor tables: ``(user_id, user_factors)`` and ``(item_id, item_factors)``."""

    users: DataFrame
    items: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` for each user-item pair; null if the user or item was not seen in training."""
        joined = pairs.join(self.users, "user_id", "left").join(
            self.items, "item_id", "left"
        )
        products = F.zip_with(
            "user_factors", "item_factors", lambda a, b: a.cast("double") * b
        )
        return joined.select(*pairs.columns, array_sum(products).alias("prediction"))

    def save(self, path: str) -> None:
        """Write both tables as Parquet."""
        self.users.write.parquet(f"{path}/users")
        self.items.write.parquet(f"{path}/items")

    @classmethod
    def load(cls, path: str) -> "Factors":
        """Load factors written by :meth:`save`."""
        spark = SparkSession.active()
        users = spark.read.schema("user_id bigint, user_factors array<float>").parquet(
            f"{path}/users"
        )
        items = spark.read.schema("item_id bigint, item_factors array<float>").parquet(
            f"{path}/items"
        )
        return cls(users, items)


def _fit_als(ratings: DataFrame, estimator: ALS) -> Factors:
    """Fit ALS, temporarily using surrogate ids for any key that exceeds its 32-bit id limit."""
    ensure_checkpoint_dir(ratings.sparkSession)
    overflow_checks = [
        F.bool_or(~F.col(key).between(-(2**31), 2**31 - 1)) for key in _KEYS
    ]
    n_ratings, *overflow_flags = ratings.agg(F.count("*"), *overflow_checks).first()
    if not n_ratings:
        raise NoTrainingData("there are no ratings to learn from")
    id_mappings = {
        key: with_row_number(ratings.select(key).distinct(), [key], "id")
        for key, overflows in zip(_KEYS, overflow_flags)
        if overflows
    }
    for key, id_mapping in id_mappings.items():
        ratings = ratings.join(id_mapping, key).withColumn(key, F.col("id")).drop("id")
    n_blocks = min(
        get_num_training_partitions(n_ratings // _RATINGS_PER_ROW), _MOST_BLOCKS
    )
    estimator.setParams(
        userCol="user_id",
        itemCol="item_id",
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
    )
    model = estimator.fit(ratings)

    def with_original_ids(factors: DataFrame, entity: str) -> DataFrame:
        key = f"{entity}_id"
        restored = (
            factors.join(id_mappings[key], "id")
            if key in id_mappings
            else factors.withColumnRenamed("id", key)
        )
        return freeze(
            restored.select(
                F.col(key).cast("bigint"), F.col("features").alias(f"{entity}_factors")
            )
        )

    return Factors(
        with_original_ids(model.userFactors, "user"),
        with_original_ids(model.itemFactors, "item"),
    )


def train_explicit_als(
    ratings: DataFrame,
    rank: int = 10,
    iterations: int = 10,
    penalty: float = 0.01,
    seed: int = 0,
) -> Factors:
    """Train explicit-feedback ALS, minimising the squared error between factor dot products and ratings."""
    return _fit_als(
        ratings, ALS(rank=rank, maxIter=iterations, regParam=penalty, seed=seed)
    )


def train_implicit_als(
    ratings: DataFrame,
    rank: int = 10,
    iterations: int = 20,
    penalty: float = 1.0,
    seed: int = 0,
) -> Factors:
    """Train implicit-feedback ALS: preference 1 for positive ratings, otherwise 0, with confidence ``1 + |rating|``.

    Users and items with no positive rating have all-zero factors. Spark solves for them without
    regularisation and can fail, so they are excluded from training and added back afterwards.
    """
    positive_flags = [
        freeze(
            ratings.groupBy(key).agg(F.bool_or(F.col("rating") > 0).alias("positive"))
        )
        for key in _KEYS
    ]
    for key, ids in zip(_KEYS, positive_flags):
        ratings = ratings.join(ids.filter("NOT positive"), key, "left_anti")
    zeros = F.array_repeat(F.lit(0).cast("float"), rank)
    zero_users, zero_items = (
        ids.filter("NOT positive").select(
            key, zeros.alias(key.replace("_id", "_factors"))
        )
        for key, ids in zip(_KEYS, positive_flags)
    )
    ratings = freeze(ratings)
    if ratings.isEmpty():
        return Factors(zero_users, zero_items)
    factors = _fit_als(
        ratings,
        ALS(
            rank=rank,
            maxIter=iterations,
            regParam=penalty,
            seed=seed,
            implicitPrefs=True,
        ),
    )
    return Factors(factors.users.union(zero_users), factors.items.union(zero_items))


def _as_matrix(factors: pa.ChunkedArray) -> np.ndarray:
    return (
        factors.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(factors), -1)
        .astype(float)
    )


def _top_n_indices(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top ``n`` scores per row; ties go to the lower column index."""
    nth_highest = np.partition(scores, -n, axis=1)[:, [-n]]
    rows, columns = np.nonzero(scores >= nth_highest)
    sort_order = np.lexsort((-scores[rows, columns], rows))
    rank_in_row = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_indices = sort_order[rank_in_row < n]
    return rows[top_indices], columns[top_indices]


def _top_n_in_tile(users: pa.Table, items: pa.Table, n: int) -> pa.Table:
    """Return each user's top ``n`` items and scores within one tile; ties go to the lower item id."""
    if not len(users) or not len(items):
        return _SCORED.empty_table()
    items = items.sort_by("item_id")
    item_matrix = _as_matrix(items["item_factors"])
    batch_size = max(_SCORES_AT_ONCE // len(items), 1)
    results = []
    for offset in range(0, len(users), batch_size):
        user_batch = users.slice(offset, batch_size)
        scores = _as_matrix(user_batch["user_factors"]) @ item_matrix.T
        rows, columns = _top_n_indices(scores, min(n, len(items)))
        arrays = [
            user_batch["user_id"].take(rows),
            items["item_id"].take(columns),
            scores[rows, columns],
        ]
        results.append(pa.table(arrays, schema=_SCORED))
    return pa.concat_tables(results)


def _l2_norm(factors_col: str) -> Column:
    return F.sqrt(
        array_sum(F.transform(factors_col, lambda value: value.cast("double") * value))
    )


def _top_n_per_tile(users: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` items per user and assigned ``item_tile``. Users are hash-bucketed to bound group size."""
    n_partitions = shuffle_partitions(users.sparkSession)
    group_keys = ("item_tile", "lot")
    n_buckets = F.greatest(
        F.ceil(F.count("*") / USERS_PER_TILE),
        F.least(F.count("*"), F.lit(_FEWEST_LOTS)),
    )
    bucket_counts = broadcast_if_small(
        users.groupBy("item_tile").agg(n_buckets.cast("int").alias("n_lots"))
    )
    bucketed_users = users.join(bucket_counts, "item_tile").withColumn(
        "lot", F.pmod(F.hash("user_id"), F.col("n_lots"))
    )
    replicated_items = items.join(bucket_counts, "item_tile").withColumn(
        "lot", F.explode(F.sequence(F.lit(0), F.col("n_lots") - 1))
    )
    inputs = [
        bucketed_users.select(*group_keys, "user_id", "user_factors"),
        replicated_items.select(*group_keys, "item_id", "item_factors"),
    ]
    user_groups, item_groups = (
        df.repartition(n_partitions, *group_keys).groupBy(*group_keys) for df in inputs
    )
    return user_groups.cogroup(item_groups).applyInArrow(
        lambda user_bucket, item_tile: _top_n_in_tile(user_bucket, item_tile, n),
        "user_id bigint, item_id bigint, score double",
    )


def select_candidate_tiles(
    users: DataFrame, current_top_n: DataFrame, longest: list[float], n: int
) -> DataFrame:
    """Pair users with each remaining ``item_tile`` whose maximum L2 norm (``longest``) allows a top-``n`` score."""
    thresholds = current_top_n.groupBy("user_id").agg(
        F.when(F.count("*") == n, F.min("score")).alias("to_beat")
    )
    user_norms = users.join(thresholds, "user_id").withColumn(
        "length", _l2_norm("user_factors") * (1 + _ROUNDING_MARGIN)
    )
    bounds = user_norms.select(
        "*", F.posexplode(double_array(longest)).alias("item_tile", "longest")
    )
    candidates = bounds.filter(
        "item_tile > 0 AND (to_beat IS NULL OR length * longest >= to_beat)"
    )
    return candidates.select(*users.columns, "item_tile")


def recommend_top_n(factors: Factors, n: int = 10) -> DataFrame:
    """Return each user's top ``n`` items with ``score`` and ``position``; ties go to the lower item id.

    Items are split into tiles by descending L2 norm, and all users are scored against the first tile.
    A score cannot exceed the product of the two norms, so tiles that cannot reach a user's current
    n-th score are pruned. The result is exact, and the full score matrix is never materialised.
    """
    ranked = with_row_number(
        factors.items.withColumn("length", _l2_norm("item_factors")),
        [F.desc("length"), "item_id"],
    )
    items = ranked.withColumn(
        "item_tile", F.expr(f"int((position - 1) div {ITEMS_PER_TILE})")
    )
    max_norms = [
        norm
        for _, norm in sorted(items.groupBy("item_tile").agg(F.max("length")).collect())
    ]
    candidates = _top_n_per_tile(
        factors.users.withColumn("item_tile", F.lit(0)), items, n
    )
    if len(max_norms) > 1:
        candidates = freeze(candidates)
        candidates = candidates.union(
            _top_n_per_tile(
                select_candidate_tiles(factors.users, candidates, max_norms, n),
                items,
                n,
            )
        )
    position = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    )
    return candidates.withColumn("position", position).filter(F.col("position") <= n)
