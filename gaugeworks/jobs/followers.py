"""Analytics jobs for the follower graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.operators.graph import paths, ranking, spectral, structure
from gaugeworks.operators.ordering import top_k
from gaugeworks.plans.workspace import freeze, scratch_path
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.files import write_text
from gaugeworks.sources.tables import read_table


def _read_edges(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "followers").selectExpr(
        "follower_id AS src", "followed_id AS dst", "weight"
    )


def _read_people(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return read_table(spark, tables, "people").select(
        F.col("person_id").alias("id"), *columns
    )


def _with_usernames(spark: SparkSession, tables: str, vertices: DataFrame) -> DataFrame:
    return vertices.join(
        _read_people(spark, tables, "username"), "id", "left"
    ).withColumnRenamed("id", "vertex_id")


def pagerank_links(spark: SparkSession, tables: str, iterations: int = 10) -> DataFrame:
    """Run a simplified PageRank that retains only vertices with incoming edges."""
    return ranking.pagerank_links(
        _read_edges(spark, tables), iterations
    ).withColumnRenamed("id", "vertex_id")


def rank_and_save(edges: DataFrame, output: str, iterations: int = 10) -> DataFrame:
    """Compute PageRank for every vertex, log graph metrics and write tab-separated ID and rank lines."""
    ranks = freeze(ranking.pagerank_static(edges, iterations))
    n_vertices, total_rank = ranks.agg(F.count("*"), F.sum("rank")).first()
    log_metrics(
        "pagerank", n_vertices=n_vertices, n_edges=edges.count(), total_rank=total_rank
    )
    write_text(ranks, output, F.concat_ws("\t", "id", "rank"))
    return ranks.withColumnRenamed("id", "vertex_id")


def pagerank_static(
    spark: SparkSession, tables: str, output: str | None = None, iterations: int = 10
) -> DataFrame:
    """Run PageRank for a fixed number of iterations, then write and return every vertex's rank."""
    return rank_and_save(
        _read_edges(spark, tables), output or scratch_path(spark, "ranks"), iterations
    )


def pagerank_converged(
    spark: SparkSession, tables: str, tolerance: float = 0.001
) -> DataFrame:
    """Run PageRank to convergence and return each registered user's username and rank."""
    ranks = ranking.pagerank_converged(_read_edges(spark, tables), tolerance)
    return (
        _read_people(spark, tables, "username")
        .join(ranks, "id")
        .withColumnRenamed("id", "person_id")
    )


def top_ranked_people(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` people by PageRank in the subgraph of those with both a username and a full name."""
    has_both_names = F.col("username").isNotNull() & F.col("full_name").isNotNull()
    all_people = _read_people(spark, tables, "username", "full_name")
    people, edges = structure.filter_subgraph(
        all_people, _read_edges(spark, tables), has_both_names
    )
    top_people = top_k(
        people.join(ranking.pagerank_converged(edges, vertices=people), "id"),
        [F.desc("rank"), "id"],
        k,
    )
    return top_people.select(
        F.col("id").alias("person_id"), "position", "username", "full_name", "rank"
    )


def connected_components(spark: SparkSession, tables: str) -> DataFrame:
    """Label each vertex with the lowest vertex ID in its connected component."""
    components = paths.connected_components(_read_edges(spark, tables))
    log_metrics("components", n_components=components.filter("id = component").count())
    return _with_usernames(spark, tables, components)


def triangle_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the triangles that contain each vertex."""
    counts = freeze(structure.triangle_count(_read_edges(spark, tables)))
    log_metrics(
        "triangles", n_triangles=(counts.agg(F.sum("n_triangles")).first()[0] or 0) // 3
    )
    return _with_usernames(spark, tables, counts)


def shortest_paths(spark: SparkSession, tables: str, source: int = 42) -> DataFrame:
    """Compute the weighted shortest-path distance from ``source`` to every vertex."""
    return paths.shortest_paths(_read_edges(spark, tables), source).withColumnRenamed(
        "id", "vertex_id"
    )


def transitive_closure(spark: SparkSession, tables: str) -> DataFrame:
    """Return all (source, target) pairs connected by a directed path in the follower graph."""
    pairs = paths.transitive_closure(_read_edges(spark, tables))
    log_metrics("closure", n_pairs=pairs.count())
    return pairs.toDF("source_id", "target_id")


def older_followers(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count and mean age of each person's older followers."""
    follower_age = F.col("source.age")
    return structure.aggregate_neighbors(
        _read_people(spark, tables, "age"),
        _read_edges(spark, tables),
        follower_age > F.col("target.age"),
        n_older=F.count("*"),
        avg_age=F.avg(follower_age),
    ).withColumnRenamed("id", "person_id")


def degree_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count vertices by degree, including isolated vertices."""
    histogram = freeze(
        structure.degree_histogram(
            _read_edges(spark, tables), _read_people(spark, tables)
        )
    )
    n_vertices, total_degree = histogram.agg(
        F.sum("n_vertices"), F.sum(F.col("degree") * F.col("n_vertices"))
    ).first()
    log_metrics(
        "graph_size", n_vertices=n_vertices or 0, n_edges=(total_degree or 0) // 2
    )
    return histogram


def power_iteration_clusters(spark: SparkSession, tables: str, k: int = 2) -> DataFrame:
    """Split the weighted graph into ``k`` clusters using power iteration clustering."""
    return spectral.power_iteration_clustering(
        _read_edges(spark, tables), k
    ).withColumnRenamed("id", "vertex_id")


_VERTICES_SQL = "vertices AS (SELECT follower_id AS id FROM followers UNION SELECT followed_id FROM followers)"


def _unroll_iterations_sql(step_sql: str) -> str:
    """Build CTEs ``ranks_1`` to ``ranks_10`` from a SQL template in which ``{ranks}`` is the previous CTE."""
    return ",\n".join(
        f"ranks_{n + 1} AS MATERIALIZED ({step_sql.format(ranks=f'ranks_{n}')})"
        for n in range(10)
    )


_LINKS_STEP_SQL = """
SELECT dst AS id, 0.15 + 0.85 * sum(rank / n_out) AS rank FROM links JOIN {ranks} r ON r.id = src GROUP BY dst"""

PAGERANK_LINKS_SQL = f"""
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS n_out
    FROM (SELECT DISTINCT follower_id AS src, followed_id AS dst FROM followers)),
ranks_0 AS (SELECT DISTINCT src AS id, 1.0::DOUBLE AS rank FROM links),
{_unroll_iterations_sql(_LINKS_STEP_SQL)}
SELECT id AS vertex_id, rank FROM ranks_10"""

_STATIC_STEP_SQL = """
SELECT v.id, 0.15 + 0.85 * coalesce(sum(r.rank / n_out), 0) AS rank
FROM vertices v LEFT JOIN links ON dst = v.id LEFT JOIN {ranks} r ON r.id = src GROUP BY v.id"""

PAGERANK_STATIC_SQL = f"""
WITH {_VERTICES_SQL},
links AS (
    SELECT follower_id AS src, followed_id AS dst, count(*) OVER (PARTITION BY follower_id) AS n_out FROM followers),
ranks_0 AS (SELECT id, 1.0::DOUBLE AS rank FROM vertices),
{_unroll_iterations_sql(_STATIC_STEP_SQL)}
SELECT id AS vertex_id, rank FROM ranks_10"""

TRIANGLE_COUNT_SQL = f"""
WITH {_VERTICES_SQL},
pairs AS (
    SELECT DISTINCT least(follower_id, followed_id) AS low, greatest(follower_id, followed_id) AS high
    FROM followers WHERE follower_id <> followed_id),
corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS id
    FROM pairs a JOIN pairs b ON b.low = a.high JOIN pairs c ON c.low = a.low AND c.high = b.high)
SELECT v.id AS vertex_id, count(corners.id) AS n_triangles, username
FROM vertices v LEFT JOIN corners ON corners.id = v.id LEFT JOIN people ON person_id = v.id GROUP BY v.id, username"""

TRANSITIVE_CLOSURE_SQL = """
WITH RECURSIVE reach(source_id, target_id) AS (
    SELECT follower_id, followed_id FROM followers
    UNION SELECT source_id, followed_id FROM reach JOIN followers ON follower_id = target_id)
SELECT * FROM reach"""

OLDER_FOLLOWERS_SQL = """
SELECT followed_id AS person_id, count(*) AS n_older, avg(fan.age) AS avg_age
FROM followers JOIN people fan ON fan.person_id = follower_id JOIN people idol ON idol.person_id = followed_id
WHERE fan.age > idol.age GROUP BY followed_id"""

DEGREE_HISTOGRAM_SQL = """
WITH ends AS (
    SELECT follower_id AS id, 1 AS n FROM followers UNION ALL SELECT followed_id, 1 FROM followers
    UNION ALL SELECT person_id, 0 FROM people)
SELECT degree, count(*) AS n_vertices FROM (SELECT sum(n)::BIGINT AS degree FROM ends GROUP BY id) GROUP BY degree"""
