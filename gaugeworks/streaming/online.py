"""Online learning models that train incrementally on each batch without rereading earlier ones.

A model's state is a few arrays whose size depends only on the number of features. It is saved
under each batch ID, so a restarted job resumes from it and skips replayed batches.
"""

import json
from abc import ABC, abstractmethod

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.draws import random_bits
from gaugeworks.functions.vectors import dot
from gaugeworks.learning.clustering import compute_cluster_sums, nearest_centroid
from gaugeworks.learning.descent import sigmoid
from gaugeworks.operators.matrix import gram, solve_normal_equations, sum_over_rows
from gaugeworks.plans.workspace import cached
from gaugeworks.sources.versions import VersionedFolder
from gaugeworks.streaming.runs import StreamRun

State = dict[str, np.ndarray]

_SAMPLES_PER_CENTRE = 100


class OnlineModel(ABC):
    """Base class for models over ``features`` of length ``width``, persisted for one writer and many readers."""

    def __init__(self, spark: SparkSession, model_path: str, width: int):
        self.width = width
        self._states = VersionedFolder(spark, model_path)

    @abstractmethod
    def _initial(self) -> State:
        """Return the state of an untrained model."""

    @abstractmethod
    def _updated(self, state: State, batch: DataFrame) -> State:
        """Return the state after training on ``batch``, which may be empty."""

    @abstractmethod
    def _prediction(self, state: State) -> Column:
        """Return the prediction expression for the given state."""

    def state(self) -> State:
        """Load the latest committed state, or return the initial state if there is none."""
        version_path = self._states.latest()
        if version_path is None:
            return self._initial()
        saved_state = json.loads(
            self._states.storage.read(f"{version_path}/state.json")
        )
        return {name: np.array(values) for name, values in saved_state.items()}

    def learn(self, batch: DataFrame, batch_id: int) -> None:
        """Train on a batch and commit the new state, unless ``batch_id`` is already committed."""
        if self._states.find(batch_id):
            return
        new_state = self._updated(self.state(), batch)
        state_json = json.dumps(
            {name: values.tolist() for name, values in new_state.items()}
        )
        self._states.commit(
            batch_id,
            lambda version_path: self._states.storage.write(
                f"{version_path}/state.json", state_json
            ),
        )

    def train_on(self, stream: DataFrame, run: StreamRun) -> None:
        """Train on every batch of the stream. A model must always be trained with the same run."""
        run.each_batch(stream, self.learn)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column using the current model."""
        return df.withColumn("prediction", self._prediction(self.state()))

    def predict_on(self, stream: DataFrame, run: StreamRun) -> DataFrame:
        """Score each batch of a separate stream with the latest model and write it with its ``prediction``."""
        return run.deliver(stream, self.predict)


class StreamingKMeans(OnlineModel):
    """Streaming k-means, with cluster means in ``centres`` and their point counts in ``weights``.

    Centres are initialised to random points from the first batch. Before each batch the weights are
    multiplied by ``decay``; a value of 1 disables decay.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_path: str,
        width: int,
        k: int = 2,
        decay: float = 1.0,
    ):
        super().__init__(spark, model_path, width)
        self.k = k
        self.decay = decay

    def _initial(self) -> State:
        return {"centres": np.zeros((self.k, self.width)), "weights": np.zeros(self.k)}

    def _starting_points(self, batch: DataFrame) -> list[list[float]]:
        """Sample up to ``k`` distinct points. Duplicates share a bucket; only its min-hash point is shuffled."""
        point_hash = random_bits("features", seed="centres")
        bucket = F.pmod(point_hash, F.lit(_SAMPLES_PER_CENTRE * self.k))
        candidates = batch.groupBy(bucket).agg(
            F.min_by("features", point_hash).alias("features")
        )
        return [row["features"] for row in candidates.orderBy(point_hash).take(self.k)]

    def _updated(self, state: State, batch: DataFrame) -> State:
        centres = state["centres"].copy()
        if not state["weights"].any():
            for index, point in enumerate(self._starting_points(batch)):
                centres[index] = point
        decayed_weights = state["weights"] * self.decay
        sums, sizes = compute_cluster_sums(batch, centres)
        weights = decayed_weights + sizes
        np.divide(
            centres * decayed_weights[:, None] + sums,
            weights[:, None],
            out=centres,
            where=sizes[:, None] > 0,
        )
        return {"centres": centres, "weights": weights}

    def _prediction(self, state: State) -> Column:
        return nearest_centroid(state["centres"])


class StreamingLinearRegression(OnlineModel):
    """Online least-squares regression that fits ``weights`` to predict ``label``, without an intercept.

    The Gram matrix is accumulated across batches, so the weights always match an exact fit on all rows
    seen so far. Each batch takes a single pass, and there is no learning rate to tune.
    """

    def _initial(self) -> State:
        return {
            "weights": np.zeros(self.width),
            "products": np.zeros((self.width + 1, self.width + 1)),
        }

    def _updated(self, state: State, batch: DataFrame) -> State:
        gram_matrix = state["products"] + gram(
            batch, F.concat("features", F.array("label")), self.width + 1
        )
        return {
            "weights": solve_normal_equations(
                gram_matrix[:-1, :-1], gram_matrix[:-1, -1]
            ),
            "products": gram_matrix,
        }

    def _prediction(self, state: State) -> Column:
        return dot("features", state["weights"])


class StreamingLogisticRegression(OnlineModel):
    """Online logistic regression that fits ``weights`` to predict a 0/1 ``label``, without an intercept.

    The loss of earlier batches is approximated by a quadratic around the current weights, with its
    Hessian stored as ``curvature``. Each batch takes Newton steps on its own loss plus that quadratic
    prior, halving any step that increases the objective.
    """

    max_passes = 20
    tolerance = 1e-3

    def _initial(self) -> State:
        return {"weights": np.zeros(self.width), "curvature": np.eye(self.width)}

    def _expansion(
        self, rows: DataFrame, weights: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the log loss, gradient and Hessian over ``rows`` at the given weights."""

        def compute_partial_sums(block: np.ndarray) -> np.ndarray:
            x, y = block[:, :-1], block[:, -1]
            margin = x @ weights
            p = sigmoid(margin)
            loss = np.sum(np.logaddexp(0, margin) - y * margin)
            return np.concatenate(
                [[loss], x.T @ (p - y), ((x.T * p * (1 - p)) @ x).ravel()]
            )

        totals = sum_over_rows(rows, "row", compute_partial_sums, self.width + 1)
        return (
            totals[0],
            totals[1 : self.width + 1],
            totals[self.width + 1 :].reshape(self.width, self.width),
        )

    def _updated(self, state: State, batch: DataFrame) -> State:
        best_state = state
        best_loss = np.inf
        step = np.zeros(self.width)
        with cached(
            batch.select(
                F.concat("features", F.array(F.col("label").cast("double"))).alias(
                    "row"
                )
            )
        ) as rows:
            for _ in range(self.max_passes):
                weights = best_state["weights"] - step
                loss, gradient, hessian = self._expansion(rows, weights)
                prior_gradient = state["curvature"] @ (weights - state["weights"])
                loss += prior_gradient @ (weights - state["weights"]) / 2
                if loss > best_loss:
                    step = step / 2
                    continue
                best_state = {
                    "weights": weights,
                    "curvature": state["curvature"] + hessian,
                }
                best_loss = loss
                step = solve_normal_equations(
                    best_state["curvature"], gradient + prior_gradient
                )
                if step @ (gradient + prior_gradient) <= self.tolerance * loss:
                    return {**best_state, "weights": weights - step}
        return best_state

    def _prediction(self, state: State) -> Column:
        return (dot("features", state["weights"]) > 0).cast("int")
