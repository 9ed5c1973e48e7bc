"""Persistent LSH indexes: hash a dataset once and reuse its signatures in later joins and searches."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.operators.similarity.buckets import Sides, expand_group_pairs
from gaugeworks.operators.similarity.sets import MinHashing
from gaugeworks.operators.similarity.vectors import GridHashing
from gaugeworks.plans.workspace import freeze
from gaugeworks.sources.versions import VersionedFolder

Hashing = MinHashing | GridHashing

_HASHING_CLASSES = {
    hashing_cls.__name__: hashing_cls for hashing_cls in (MinHashing, GridHashing)
}


def _candidate_struct(group_id_col: str, candidate_ids_col: str) -> Column:
    return F.struct(
        F.col(group_id_col).alias("id"), F.col(candidate_ids_col).alias("others")
    )


def _top_k_per_query(
    candidates: DataFrame, query_groups: DataFrame, k: int, allow_self_match: bool
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query group member, given ``(id, others, distance)`` candidates.

    Each group keeps ``k + 1`` candidates, since a member may have to exclude itself.
    """
    neighbor_id = F.explode(F.slice(F.sort_array("others"), 1, k + 1)).alias(
        "neighbour_id"
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    top_candidates = (
        candidates.select("id", "distance", neighbor_id)
        .withColumn("place", rank)
        .filter(F.col("place") <= k + 1)
    )
    neighbor_lists = top_candidates.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))).alias("best")
    )
    queries = neighbor_lists.join(query_groups.select("id", "ids"), "id").select(
        "best", F.explode("ids").alias("probe_id")
    )
    eligible_neighbors = F.filter(
        "best",
        lambda neighbor: F.lit(allow_self_match)
        | (neighbor["neighbour_id"] != F.col("probe_id")),
    )
    neighbors = queries.select(
        "probe_id", F.posexplode(F.slice(eligible_neighbors, 1, k))
    )
    return neighbors.select(
        "probe_id",
        (F.col("pos") + 1).alias("position"),
        "col.neighbour_id",
        "col.distance",
    )


@dataclass(frozen=True)
class SignatureIndex:
    """A persisted index of ``(id, value)`` rows: groups with signatures (``bundles``) and their ``hashing`` scheme."""

    hashing: Hashing
    bundles: DataFrame

    @classmethod
    def build(cls, df: DataFrame, hashing: Hashing, folder: str) -> "SignatureIndex":
        """Compute signatures for ``df`` and publish them as the latest index version in ``folder``."""
        versions = VersionedFolder(df.sparkSession, folder)

        def write_index(version_path: str) -> None:
            hashing.sign(df).write.parquet(f"{version_path}/bundles")
            versions.storage.write(
                f"{version_path}/hashing.json",
                json.dumps([type(hashing).__name__, asdict(hashing)]),
            )

        versions.publish(write_index)
        return cls.load(df.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SignatureIndex":
        """Load the latest index version from ``folder``."""
        versions = VersionedFolder(spark, folder)
        if (version_path := versions.latest()) is None:
            raise FileNotFoundError(f"no index has been built in {folder}")
        class_name, params = json.loads(
            versions.storage.read(f"{version_path}/hashing.json")
        )
        return cls(
            _HASHING_CLASSES[class_name](**params),
            spark.read.parquet(f"{version_path}/bundles"),
        )

    def join(self, other: "SignatureIndex | None" = None) -> DataFrame:
        """Find similar pairs within this index, or between it and another with the same hashing settings."""
        if other and other.hashing != self.hashing:
            raise ValueError(
                f"signatures by {self.hashing} cannot be compared with those by {other.hashing}"
            )
        sides = Sides(self.bundles, other and other.bundles)
        return expand_group_pairs(self.hashing.close_pairs(sides), sides)

    def nearest(self, queries: DataFrame | None = None, k: int = 2) -> DataFrame:
        """Return up to ``k`` neighbours per ``probe_id``, with ``position``, ``neighbour_id`` and exact ``distance``.

        Only ``queries`` is hashed. If it is omitted, each indexed row is queried against all the others.
        Duplicates share one search, and their pairs are never enumerated. Ties are broken by lowest id.
        """
        if queries is not None:
            query_groups = freeze(self.hashing.sign(queries))
            pairs = self.hashing.close_pairs(Sides(query_groups, self.bundles))
            return _top_k_per_query(
                pairs.selectExpr("id_a AS id", "ids_b AS others", "distance"),
                query_groups,
                k,
                True,
            )
        pairs = self.hashing.close_pairs(Sides(self.bundles))
        candidates = pairs.select(
            F.inline(
                F.array(
                    _candidate_struct("id_a", "ids_b"),
                    _candidate_struct("id_b", "ids_a"),
                )
            ),
            "distance",
        )
        duplicates = self.bundles.filter(F.size("ids") > 1).select(
            "id", "ids", F.lit(0.0)
        )
        return _top_k_per_query(candidates.union(duplicates), self.bundles, k, False)
