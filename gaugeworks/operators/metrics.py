"""Evaluation metrics for classification, ranking and regression. Ratios of 0/0 are treated as 0."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import double_array, safe_divide
from gaugeworks.functions.vectors import array_sum
from gaugeworks.operators.ordering import with_row_number, with_running_sums
from gaugeworks.operators.relational import union_all
from gaugeworks.plans.workspace import freeze


def with_totals(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute global aggregates and add them to every row as literal columns."""
    totals = df.agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    totals_row = totals.first()
    return df.withColumns(
        {
            field.name: F.lit(totals_row[field.name]).cast(field.dataType)
            for field in totals.schema
        }
    )


def class_distribution(
    df: DataFrame, label_col: str, **conditions: Column
) -> DataFrame:
    """Return each class's zero-based ``class_index`` (by ascending label), ``n``, ``share`` and a count per condition."""
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    classes = with_row_number(
        df.groupBy(label_col).agg(F.count("*").alias("n"), *counts), [label_col]
    )
    class_index = (F.col("position") - 1).cast("int").alias("class_index")
    return with_totals(classes, total=F.sum("n")).select(
        label_col,
        class_index,
        "n",
        safe_divide("n", "total").alias("share"),
        *conditions,
    )


def accuracy(df: DataFrame, prediction_col: str, label_col: str) -> float | None:
    """Return the fraction of rows whose prediction equals the label, or None for empty input."""
    return df.agg(
        F.avg((F.col(prediction_col) == F.col(label_col)).cast("double"))
    ).first()[0]


def _threshold_counts(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Count positives and negatives per distinct score, with cumulative ``tp`` and ``fp`` at or above that score."""
    counts = df.groupBy(F.col(score_col).alias("threshold")).agg(
        F.count_if(F.col(label_col) == 1).alias("new_tp"),
        F.count_if(F.col(label_col) == 0).alias("new_fp"),
    )
    return with_running_sums(counts, [F.desc("threshold")], tp="new_tp", fp="new_fp")


def _area_under_roc() -> Column:
    positives = F.sum("new_tp").cast("double")
    negatives = F.sum("new_fp")
    area = F.sum(F.col("new_fp") * (F.col("tp") - F.col("new_tp") / 2))
    return (
        F.when(negatives == 0, 1.0)
        .when(positives == 0, 0.0)
        .otherwise(F.try_divide(area, positives * negatives))
    )


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the exact area under the ROC curve for labels 0 and 1, or None for empty input."""
    return _threshold_counts(df, score_col, label_col).agg(_area_under_roc()).first()[0]


def binary_metrics(
    df: DataFrame,
    score_col: str,
    label_col: str,
    betas: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute metrics with each distinct score as the ``threshold`` at or above which rows are predicted positive.

    Each row has ``precision``, ``recall``, ``fpr``, ``f1`` and an F-measure per entry of ``betas``.
    ``is_best`` marks the highest threshold with the best F1, and every row includes the trapezoidal
    areas under the ROC and precision-recall curves. Scores are not binned.
    """
    tp, fp = F.col("tp"), F.col("fp")
    prev_tp = tp - F.col("new_tp")
    prev_fp = fp - F.col("new_fp")
    precision = safe_divide(tp, tp + fp)
    prev_precision = F.coalesce(F.try_divide(prev_tp, prev_tp + prev_fp), F.lit(1.0))

    def f_measure(beta: float) -> Column:
        return safe_divide(
            (1 + beta * beta) * tp, beta * beta * F.col("positives") + tp + fp
        )

    counts = with_totals(
        _threshold_counts(df, score_col, label_col),
        positives=F.sum("new_tp"),
        negatives=F.sum("new_fp"),
    )
    curve = with_totals(
        counts,
        best=F.max(F.struct(f_measure(1.0), "threshold"))["threshold"],
        area_roc=_area_under_roc(),
        area_pr=F.sum(
            safe_divide("new_tp", "positives") * (precision + prev_precision) / 2
        ),
    )
    return curve.select(
        "threshold",
        tp,
        fp,
        precision.alias("precision"),
        safe_divide(tp, "positives").alias("recall"),
        safe_divide(fp, "negatives").alias("fpr"),
        *[
            f_measure(beta).alias(name)
            for name, beta in {"f1": 1.0, **(betas or {})}.items()
        ],
        (F.col("threshold") == F.col("best")).alias("is_best"),
        "area_roc",
        "area_pr",
    )


def best_threshold(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the highest threshold that maximizes F1, or None for empty input."""
    best_row = binary_metrics(df, score_col, label_col).filter("is_best").first()
    return best_row and best_row["threshold"]


def multiclass_metrics(
    df: DataFrame, prediction_col: str, label_col: str, classes: Sequence[int]
) -> DataFrame:
    """Return one row per true class with its confusion matrix counts, per-class metrics and the weighted averages.

    Rows whose label or prediction is not in ``classes`` are excluded.
    """
    valid_rows = df.filter(
        F.col(prediction_col).isin(*classes) & F.col(label_col).isin(*classes)
    )
    count_cols = {label: f"as_{label}" for label in classes}
    confusion_matrix = freeze(
        valid_rows.groupBy(label_col).agg(
            *[
                F.count_if(F.col(prediction_col) == v).alias(c)
                for v, c in count_cols.items()
            ]
        )
    )
    with_marginals = with_totals(
        confusion_matrix, **{f"all_{col}": F.sum(col) for col in count_cols.values()}
    )

    def get_class_count(prefix: str) -> Column:
        return F.coalesce(
            *[
                F.when(F.col(label_col) == label, F.col(prefix + col))
                for label, col in count_cols.items()
            ]
        )

    tp = get_class_count("")
    n_predicted = get_class_count("all_")
    support, total = (
        sum(F.col(prefix + col) for col in count_cols.values())
        for prefix in ("", "all_")
    )
    per_class = {
        "precision": safe_divide(tp, n_predicted),
        "recall": safe_divide(tp, support),
        "f1": safe_divide(2 * tp, n_predicted + support),
        "fpr": safe_divide(n_predicted - tp, total - support),
    }
    overall = {"accuracy": safe_divide(F.sum(tp), F.sum(support))}
    overall |= {
        f"weighted_{name}": safe_divide(F.sum(F.col(name) * support), F.sum(support))
        for name in per_class
    }
    return with_totals(with_marginals.withColumns(per_class), **overall).select(
        label_col, *count_cols.values(), *per_class, *overall
    )


def _pooled_scores(
    name_template: str, tp: Column, n_predicted: Column, n_actual: Column
) -> dict[str, Column]:
    return {
        name_template.format("precision"): safe_divide(tp, n_predicted),
        name_template.format("recall"): safe_divide(tp, n_actual),
        name_template.format("f1"): safe_divide(2 * tp, n_predicted + n_actual),
    }


def multilabel_metrics(
    df: DataFrame, prediction_col: str, label_col: str, labels: Sequence[object]
) -> DataFrame:
    """Return sample-averaged, micro-averaged and per-label ``(metric, value)`` rows for two columns of label sets."""
    n_predicted = F.size(F.array_distinct(prediction_col))
    n_actual = F.size(F.array_distinct(label_col))
    tp = F.size(F.array_intersect(prediction_col, label_col))
    n_errors = n_predicted + n_actual - 2 * tp
    per_row = _pooled_scores("{}", tp, n_predicted, n_actual) | {
        "accuracy": safe_divide(tp, tp + n_errors),
        "hamming_loss": n_errors / len(labels),
        "subset_accuracy": (n_errors == 0).cast("double"),
    }
    metrics = {
        name: F.coalesce(F.avg(expr), F.lit(0.0)) for name, expr in per_row.items()
    }
    metrics |= _pooled_scores(
        "micro_{}", F.sum(tp), F.sum(n_predicted), F.sum(n_actual)
    )
    for label in labels:
        predicted = F.array_contains(prediction_col, label)
        actual = F.array_contains(label_col, label)
        metrics |= _pooled_scores(
            f"{{}}_{label}",
            F.count_if(predicted & actual),
            F.count_if(predicted),
            F.count_if(actual),
        )
    return df.agg(*[expr.alias(name) for name, expr in metrics.items()]).unpivot(
        [], None, "metric", "value"
    )


def ranking_metrics(
    rankings: DataFrame,
    relevant_items: DataFrame,
    user_col: str,
    item_col: str,
    ks: Sequence[int] = (1, 3, 5),
) -> DataFrame:
    """Compute precision and NDCG at each ``k`` and mean average precision, averaged over users with a ranking.

    ``rankings`` has one row per entry in a user's ranking, with its one-based ``position``. ``relevant_items``
    has one row per relevant item, with no limit per user. Users with no relevant items score 0.
    """
    combined = union_all(
        [
            rankings.select(
                user_col, item_col, "position", F.lit(False).alias("relevant")
            ),
            relevant_items.select(
                user_col,
                item_col,
                F.lit(None).alias("position"),
                F.lit(True).alias("relevant"),
            ),
        ]
    )
    user_items = combined.groupBy(user_col, item_col).agg(
        F.min("position").alias("position"), F.max("relevant").alias("relevant")
    )
    user_stats = user_items.groupBy(user_col).agg(
        F.sort_array(
            F.collect_list(F.when(F.col("relevant"), F.col("position")))
        ).alias("hits"),
        F.count_if("relevant").alias("n_relevant"),
        F.count("position").alias("n_listed"),
    )

    def metrics_at_k(k: int) -> Column:
        top_k_hits = F.filter("hits", lambda position: position <= k)
        dcg = array_sum(
            F.transform(top_k_hits, lambda position: 1 / F.log2(position + 1))
        )
        ideal_dcgs = double_array(
            sum(1 / math.log2(i + 2) for i in range(n)) for n in range(k + 1)
        )
        precisions = F.transform(
            "hits", lambda position, hit_index: (hit_index + 1) / position
        )
        return F.struct(
            F.lit(k).alias("k"),
            F.avg(F.size(top_k_hits) / k).alias("precision_at_k"),
            F.avg(safe_divide(dcg, ideal_dcgs[F.least("n_relevant", F.lit(k))])).alias(
                "ndcg_at_k"
            ),
            F.avg(safe_divide(array_sum(precisions), "n_relevant")).alias(
                "mean_average_precision"
            ),
        )

    return (
        user_stats.filter("n_listed > 0")
        .agg(F.array(*map(metrics_at_k, ks)).alias("scores"))
        .select(F.inline("scores"))
    )


def regression_metrics(df: DataFrame, prediction_col: str, label_col: str) -> DataFrame:
    """Compute one row of ``n`` and standard regression metrics in a single pass, skipping rows missing either value.

    ``explained_variance`` is the mean squared distance of the predictions from the mean label.
    """
    predicted = F.col(prediction_col).cast("double")
    actual = F.col(label_col).cast("double")
    mse = F.avg(F.pow(predicted - actual, 2))
    return df.dropna(subset=[prediction_col, label_col]).agg(
        F.count("*").alias("n"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(predicted - actual)).alias("mae"),
        (1 - F.try_divide(mse, F.var_pop(actual))).alias("r2"),
        (F.var_pop(predicted) + F.pow(F.avg(predicted - actual), 2)).alias(
            "explained_variance"
        ),
    )
