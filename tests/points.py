"""Shared test helpers for loading valid labelled points as NumPy arrays and computing evaluation metrics."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

_TARGET_VALIDATORS = {
    None: lambda value: True,
    "label": lambda value: value in (0, 1),
    "category": lambda value: value in (0, 1, 2),
    "target": lambda value: value is not None and math.isfinite(value),
}


@dataclass
class Points:
    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray

    def aligned(
        self, result_df: DataFrame, holdout_fraction: float | None = None
    ) -> pd.DataFrame:
        """Return the result sorted by point ID, after validating its IDs and, if given, the holdout fraction."""
        result_pdf = result_df.toPandas().sort_values("point_id", ignore_index=True)
        assert result_pdf.point_id.tolist() == self.ids.tolist()
        if holdout_fraction:
            assert abs(result_pdf.held_out.mean() - holdout_fraction) < 2 / math.sqrt(
                len(result_pdf)
            )
        return result_pdf


def usable(records, label_column: str | None = None) -> Points:
    valid_rows = [
        row
        for row in sorted(records("labeled_points"), key=lambda row: row["point_id"])
        if len(row["features"] or []) == 12
        and all(map(_TARGET_VALIDATORS["target"], row["features"]))
        and _TARGET_VALIDATORS[label_column](row.get(label_column))
    ]
    return Points(
        *(
            np.array([row.get(column) for row in valid_rows])
            for column in ("point_id", "features", label_column)
        )
    )


def area_under_roc(scores, labels) -> float:
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    is_positive = np.asarray(labels) == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def add_intercept_column(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def student_t_p_value(t: float, dof: float) -> float:
    """Compute the two-sided p-value under Student's t-distribution by numerical integration."""
    angles = np.linspace(0, math.atan(abs(t) / math.sqrt(dof)), 20_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return float(1 - 2 * scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles))
