"""Streaming A/B testing: Welch's t-test on the cumulative data at the end of each interval."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.distributions import student_t_two_sided_p_value
from gaugeworks.functions.numbers import is_finite
from gaugeworks.functions.times import interval_start
from gaugeworks.operators.ordering import with_row_number, with_running_sums
from gaugeworks.plans.workspace import freeze
from gaugeworks.reporting import log_metrics
from gaugeworks.streaming.runs import StreamRun

GROUPS = ("control", "treated")


@dataclass(frozen=True)
class ExperimentConfig:
    """Evaluation settings and stopping criteria for an A/B test.

    The test may stop at the first interval with a p-value below ``alpha``, or after ``max_intervals``.
    The first ``peace`` intervals are skipped as warm-up. If set, ``window`` limits the test to that
    many of the most recent intervals.
    """

    seconds: int = 5
    alpha: float = 0.05
    max_intervals: int = 100
    peace: int = 0
    window: int = 0


def interval_moments(
    df: DataFrame, time_col: str, treatment_col: str, value_col: str, seconds: int
) -> DataFrame:
    """Compute the count, mean and population variance of the finite values per interval and group."""
    moments = []
    for group, in_group in zip(GROUPS, (~F.col(treatment_col), F.col(treatment_col))):
        group_value = F.when(in_group, F.col(value_col))
        # Use the exact value when all values are equal; rounding error in avg would add spurious variance.
        mean = F.when(F.var_pop(group_value) == 0, F.min(group_value)).otherwise(
            F.avg(group_value)
        )
        moments += [
            F.count(group_value).alias(f"count_{group}"),
            mean.alias(f"mean_{group}"),
            F.var_pop(group_value).alias(f"var_{group}"),
        ]
    valid_df = df.filter(F.col(treatment_col).isNotNull() & is_finite(value_col))
    return valid_df.groupBy(
        interval_start(time_col, seconds).alias("interval_start")
    ).agg(*moments)


def _cumulative_sums(
    moments: DataFrame, config: ExperimentConfig
) -> tuple[DataFrame, dict[str, float]]:
    """Compute running counts, sums and sums of squares, shifted by each group's first mean for numerical stability."""
    if config.peace:
        moments = with_row_number(moments, ["interval_start"]).filter(
            F.col("position") > config.peace
        )
    first_means = [
        F.min_by(f"mean_{g}", F.when(F.col(f"count_{g}") > 0, F.col("interval_start")))
        for g in GROUPS
    ]
    shifts = {
        group: mean or 0.0
        for group, mean in zip(GROUPS, moments.agg(*first_means).first())
    }
    increment_exprs = {"position": F.lit(1)}
    for group, shift in shifts.items():
        n = F.col(f"count_{group}")
        shifted_mean = F.col(f"mean_{group}") - shift
        increment_exprs |= {
            f"n_{group}": n,
            f"sum_{group}": n * shifted_mean,
            f"squares_{group}": n * (F.col(f"var_{group}") + shifted_mean**2),
        }
    increments = moments.select(
        "interval_start",
        *[expr.alias(f"new_{name}") for name, expr in increment_exprs.items()],
    )
    totals = with_running_sums(
        increments,
        ["interval_start"],
        **{name: f"new_{name}" for name in increment_exprs},
    )
    if config.window:
        sum_cols = [name for name in increment_exprs if name != "position"]
        lagged_totals = totals.select(
            (F.col("position") + config.window).alias("position"),
            F.struct(*sum_cols).alias("old"),
        )
        rolling_sums = {
            name: F.col(name) - F.coalesce(f"old.{name}", F.lit(0)) for name in sum_cols
        }
        totals = totals.join(lagged_totals, "position", "left").withColumns(
            rolling_sums
        )
    return totals, shifts


def welch_by_interval(moments: DataFrame, config: ExperimentConfig) -> DataFrame:
    """Run Welch's t-test at the end of each interval from :func:`interval_moments` and flag the stopping interval."""
    totals, shifts = _cumulative_sums(freeze(moments), config)

    def compute_group_stats(group: str) -> tuple[Column, Column, Column]:
        n = F.col(f"n_{group}")
        total = F.col(f"sum_{group}")
        shifted_mean = F.try_divide(total, n)
        variance = F.try_divide(
            F.greatest(F.col(f"squares_{group}") - total * shifted_mean, F.lit(0.0)),
            n - 1,
        )
        se_squared = F.try_divide(variance, n)
        return (
            shifted_mean + shifts[group],
            se_squared,
            F.try_divide(se_squared**2, n - 1),
        )

    (mean_a, se_squared_a, dof_term_a), (mean_b, se_squared_b, dof_term_b) = map(
        compute_group_stats, GROUPS
    )
    statistics = {
        "t": F.try_divide(mean_b - mean_a, F.sqrt(se_squared_a + se_squared_b)),
        "dof": F.try_divide(
            (se_squared_a + se_squared_b) ** 2, dof_term_a + dof_term_b
        ),
    }
    results = totals.withColumns(statistics).withColumn(
        "p_value", F.round(student_t_two_sided_p_value("t", "dof"), 6)
    )
    first_significant = (
        results.filter(F.col("p_value") < config.alpha)
        .agg(F.min("position"))
        .first()[0]
    )
    is_stop = F.col("position") == min(
        first_significant or config.max_intervals, config.max_intervals
    )
    return results.select(
        "interval_start",
        "n_control",
        "n_treated",
        "t",
        "dof",
        "p_value",
        is_stop.alias("is_stop"),
    )


def stream_ab_test(
    stream: DataFrame,
    run: StreamRun,
    time_col: str,
    treatment_col: str,
    value_col: str,
    config: ExperimentConfig = ExperimentConfig(),
    end_at_stop: bool = False,
) -> DataFrame:
    """Write and log the test results after every batch. Late rows update the intervals they belong to.

    The state is one row per interval, regardless of input size. With ``end_at_stop``, the stream
    stops as soon as a committed batch contains a row flagged ``is_stop``.
    """

    def log_and_check_stop(outputs: dict[str, DataFrame]) -> bool:
        results = outputs["rows"]
        latest, may_stop = results.agg(
            F.max(F.struct(*results.columns)), F.bool_or("is_stop")
        ).first()
        log_metrics(
            "ab_test", **(latest.asDict() if latest else {}), may_stop=bool(may_stop)
        )
        return end_at_stop and bool(may_stop)

    moments = interval_moments(
        stream, time_col, treatment_col, value_col, config.seconds
    )
    return run.deliver(
        moments,
        lambda batch: welch_by_interval(batch, config),
        "complete",
        log_and_check_stop,
    )
