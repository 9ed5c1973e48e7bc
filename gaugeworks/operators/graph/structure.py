"""Local graph structure: degrees, neighborhoods, triangles and subgraphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.aggregates import count_by
from gaugeworks.operators.graph.links import is_self_loop, get_vertices
from gaugeworks.plans.workspace import store


def degrees(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Return each vertex's ``degree`` (in-degree plus out-degree). Pass ``vertices`` to include isolated vertices."""
    endpoints = edges.select(
        F.explode(F.array("src", "dst")).alias("id"), F.lit(1).alias("degree")
    )
    if vertices is not None:
        endpoints = endpoints.union(vertices.select("id", F.lit(0)))
    return endpoints.groupBy("id").agg(F.sum("degree").alias("degree"))


def degree_histogram(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Count vertices by degree."""
    return count_by(degrees(edges, vertices), "degree", name="n_vertices")


def aggregate_neighbors(
    vertices: DataFrame, edges: DataFrame, condition: Column, **aggregates: Column
) -> DataFrame:
    """Aggregate each vertex's incoming edges that satisfy ``condition``, omitting vertices with no such edges.

    Expressions can access the attributes of both endpoints through the ``source`` and ``target`` structs.
    """
    attributes = F.struct(*vertices.columns)
    sources = vertices.select(F.col("id").alias("src"), attributes.alias("source"))
    targets = vertices.select(F.col("id").alias("dst"), attributes.alias("target"))
    # Join targets first: Spark does not split skewed partitions in a join whose partitioning the aggregation reuses.
    triplets = edges.join(targets, "dst").join(sources, "src").filter(condition)
    return triplets.groupBy(F.col("dst").alias("id")).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def filter_subgraph(
    attributes: DataFrame, edges: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the induced subgraph: vertices matching ``condition``, with their attributes, and the edges between them."""
    vertices = store(
        attributes.filter(condition).join(get_vertices(edges), "id", "left_semi"),
        "vertices",
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(
            vertices.select(F.col("id").alias(endpoint)), endpoint, "left_semi"
        )
    return vertices, edges


def triangle_count(edges: DataFrame) -> DataFrame:
    """Count the triangles at each vertex as ``n_triangles``, ignoring direction, self-loops and duplicate edges.

    Each edge is stored only at its lower-degree endpoint. This bounds adjacency list length by the
    square root of twice the edge count and keeps the lists of hubs shortest. Each triangle is found
    exactly once, by intersecting two adjacency lists.
    """
    canonical_edges = store(
        edges.select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        ).distinct(),
        "pairs",
    )
    degree_df = store(degrees(canonical_edges), "degrees")
    with_degrees = (
        canonical_edges.filter(~is_self_loop())
        .join(degree_df.toDF("src", "at_src"), "src")
        .join(degree_df.toDF("dst", "at_dst"), "dst")
    )
    is_forward = F.col("at_src") <= F.col("at_dst")
    lower, higher = (
        F.when(is_forward, F.col(a)).otherwise(F.col(b))
        for a, b in (("src", "dst"), ("dst", "src"))
    )
    adjacency = store(
        with_degrees.groupBy(lower.alias("first")).agg(
            F.collect_list(higher).alias("of_first")
        ),
        "neighbours",
    )
    wedges = adjacency.withColumn("second", F.explode("of_first")).join(
        adjacency.toDF("second", "of_second").hint("merge"), "second"
    )
    triangles = wedges.select(
        "first",
        "second",
        F.explode(F.array_intersect("of_first", "of_second")).alias("third"),
    )
    triangle_vertices = triangles.select(
        F.explode(F.array("first", "second", "third")).alias("id"), F.lit(1).alias("n")
    )
    return (
        triangle_vertices.union(degree_df.select("id", F.lit(0)))
        .groupBy("id")
        .agg(F.sum("n").alias("n_triangles"))
    )
