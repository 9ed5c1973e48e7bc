"""Nearest-neighbour search using persisted hash signature indexes."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions.text import terms
from gaugeworks.jobs.points.inputs import WIDTH, feature_rows
from gaugeworks.operators.relational import union_tagged
from gaugeworks.operators.similarity import GridHashing, MinHashing, SignatureIndex
from gaugeworks.plans.shaping import spread
from gaugeworks.plans.workspace import scratch_path
from gaugeworks.sources.tables import read_table


def stored_signature_search(
    spark: SparkSession, tables: str, output: str | None = None, k: int = 2
) -> DataFrame:
    """Build signature indexes and find up to ``k`` nearest neighbours of each document and point.

    Document neighbours must have a Jaccard distance below 0.6 between their term sets, and point
    neighbours a Euclidean distance below 2.5. The indexes are saved to ``output/documents`` and
    ``output/points``, and can be reloaded with ``SignatureIndex.load`` for later queries and joins.
    """
    output = output or scratch_path(spark, "signatures")
    collections = {
        "documents": (
            spread(read_table(spark, tables, "documents")).select(
                "doc_id", terms("text")
            ),
            MinHashing(0.6),
        ),
        "points": (feature_rows(spark, tables), GridHashing(WIDTH, 2.5)),
    }
    neighbours = {
        name: SignatureIndex.build(
            df.toDF("id", "value"), hashing, f"{output}/{name}"
        ).nearest(k=k)
        for name, (df, hashing) in collections.items()
    }
    return union_tagged("collection", **neighbours)
