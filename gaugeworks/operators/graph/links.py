"""Message passing for iterative graph algorithms: send each vertex's state along its edges.

Edges are partitioned and sorted by source once, then cached on the executors, so each step shuffles
only messages, pre-aggregated by destination. A step references the state only once, so the query plan
grows linearly with the number of steps. The state is checkpointed every few steps to truncate lineage.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.plans.shaping import partitions_for_rows
from gaugeworks.plans.skew import JoinSalter
from gaugeworks.plans.workspace import cached, freeze

STEPS_PER_CHECKPOINT = 5
_EDGES_PER_TASK = 1_000_000

Step = Callable[[DataFrame], DataFrame]


class ConvergenceError(RuntimeError):
    """Raised when an algorithm reaches its iteration limit without converging."""

    def __init__(self, algorithm: str, max_iterations: int):
        super().__init__(
            f"{algorithm} did not finish within {max_iterations} iterations; raise max_iterations"
        )


@dataclass(frozen=True)
class PartitionedEdges:
    """Edges partitioned by :func:`laid_out`. ``lanes`` salts the join key of high-degree sources to reduce skew."""

    edges: DataFrame
    lanes: JoinSalter
    partitions: int

    def gather(
        self, state: DataFrame, where: Column | None = None, **aggregates: Column
    ) -> DataFrame:
        """Join each edge to its source vertex's state and aggregate the messages by destination.

        If ``where`` is given, only matching edges send a message.
        """
        src_state = self.lanes.copy(state.withColumnRenamed("id", "src"))
        copartitioned_state = src_state.repartition(
            self.partitions, *self.lanes.join_keys
        )
        messages = self.edges.join(
            copartitioned_state.hint("merge"), self.lanes.join_keys
        )
        filtered = messages if where is None else messages.filter(where)
        return filtered.groupBy(F.col("dst").alias("id")).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )

    def looped_vertices(self) -> DataFrame:
        """Return the vertices that have a self-loop, which is all of them after :func:`with_self_loops`."""
        return self.edges.filter(is_self_loop()).select(F.col("src").alias("id"))


@contextmanager
def laid_out(edges: DataFrame) -> Iterator[PartitionedEdges]:
    """Partition, sort and cache edges (one row per vertex pair). Lost partitions are recovered from a checkpoint."""
    checkpointed = freeze(edges)
    salter = JoinSalter(checkpointed, "src")
    n_partitions = partitions_for_rows(checkpointed, _EDGES_PER_TASK)
    partitioned = (
        salter.deal(checkpointed)
        .repartition(n_partitions, *salter.join_keys)
        .sortWithinPartitions(*salter.join_keys)
    )
    with cached(partitioned):
        # Spark only uses a cache's partitioning and sort order once the cache is materialized.
        partitioned.write.format("noop").mode("append").save()
        yield PartitionedEdges(partitioned, salter, n_partitions)


def is_self_loop() -> Column:
    """Return whether an edge's source and destination are the same vertex."""
    return F.col("src") == F.col("dst")


def get_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct vertex ids in ``src`` and ``dst``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def _edge_struct(src: str, dst: str, *attributes: Column) -> Column:
    return F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"), *attributes)


def with_reverse_edges(edges: DataFrame) -> DataFrame:
    """Add the reverse of every edge in a single pass."""
    attributes = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        F.inline(F.array(_edge_struct("src", "dst"), _edge_struct("dst", "src"))),
        *attributes,
    )


def with_self_loops(edges: DataFrame) -> DataFrame:
    """Add zero-weight self-loops to weighted edges so each vertex passes its own state to the next iteration."""
    original_edge = _edge_struct(
        "src", "dst", F.col("weight").cast("double").alias("weight")
    )
    self_loops = [
        _edge_struct(endpoint, endpoint, F.lit(0.0).alias("weight"))
        for endpoint in ("src", "dst")
    ]
    return edges.select(F.inline(F.array(original_edge, *self_loops)))


def _iter_checkpoints(
    state: DataFrame, step: Step, iterations: int
) -> Iterator[DataFrame]:
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
            state = freeze(state)
            yield state


def iterate(state: DataFrame, step: Step, iterations: int) -> DataFrame:
    """Apply ``step`` a fixed number of times and return the checkpointed state."""
    for checkpoint in _iter_checkpoints(state, step, iterations):
        state = checkpoint
    return state


def iterate_until_converged(
    state: DataFrame,
    step: Step,
    not_converged: Column,
    max_iterations: int,
    algorithm: str,
) -> DataFrame:
    """Apply ``step`` until no row matches ``not_converged``, checking at each checkpoint, and return that state."""
    for checkpoint in _iter_checkpoints(state, step, max_iterations):
        if checkpoint.filter(not_converged).count() == 0:
            return checkpoint
    raise ConvergenceError(algorithm, max_iterations)
