"""Custom ``pyspark.ml`` pipeline stages that can be saved and loaded with their parameters."""

import pkgutil
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gaugeworks.functions.vectors import dot
from gaugeworks.operators.features import assemble_vector
from gaugeworks.operators.mapping import map_values


class _Stored(DefaultParamsReadable, DefaultParamsWritable):
    """Persistence mixin. Loading calls the constructor without arguments, so all of them must be optional."""

    def _set_given(self, **params: object) -> None:
        self._set(
            **{name: value for name, value in params.items() if value is not None}
        )


class Shift(Transformer, HasInputCol, HasOutputCol, _Stored):
    """Adds a constant to a column of doubles."""

    shift = Param(
        Params._dummy(), "shift", "the constant to add", TypeConverters.toFloat
    )

    def __init__(
        self, column: str | None = None, output: str | None = None, shift: float = 0.5
    ):
        super().__init__()
        self._set_given(inputCol=column, outputCol=output, shift=shift)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        field = dataset.schema[self.getInputCol()]
        if field.dataType != DoubleType():
            raise TypeError(
                f"{field.name} must be a double, not {field.dataType.simpleString()}"
            )
        return dataset.withColumn(
            self.getOutputCol(), F.col(field.name) + self.getOrDefault(self.shift)
        )


class RowFunction(Transformer, HasInputCols, HasOutputCol, _Stored):
    """Applies a user-defined function, referenced as ``module:function`` so that the stage can be saved."""

    function = Param(
        Params._dummy(),
        "function",
        "the function, as module:name",
        TypeConverters.toString,
    )
    resultType = Param(
        Params._dummy(),
        "resultType",
        "the SQL type of its result",
        TypeConverters.toString,
    )
    batched = Param(
        Params._dummy(),
        "batched",
        "whether it works on whole Arrow arrays",
        TypeConverters.toBoolean,
    )

    def __init__(
        self,
        function: str | None = None,
        columns: Sequence[str] | None = None,
        output: str | None = None,
        result_type: str = "double",
        batched: bool = False,
    ):
        super().__init__()
        self._set_given(
            function=function,
            inputCols=columns,
            outputCol=output,
            resultType=result_type,
            batched=batched,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        function = pkgutil.resolve_name(self.getOrDefault(self.function))
        result_type = self.getOrDefault(self.resultType)
        batched = self.getOrDefault(self.batched)
        return map_values(
            dataset,
            function,
            self.getInputCols(),
            self.getOutputCol(),
            result_type,
            batched,
        )


class _LinearParams(HasInputCols, _Stored):
    coefficients = Param(
        Params._dummy(),
        "coefficients",
        "one weight per input slot",
        TypeConverters.toListFloat,
    )
    intercept = Param(
        Params._dummy(), "intercept", "the constant term", TypeConverters.toFloat
    )

    def __init__(
        self,
        columns: Sequence[str] | None = None,
        coefficients: Sequence[float] | None = None,
        intercept: float = 0.0,
    ):
        super().__init__()
        self._set_given(
            inputCols=columns, coefficients=coefficients, intercept=intercept
        )


class LinearScorerModel(_LinearParams, Model):
    """Adds ``raw_1`` (the margin), ``raw_0`` (its negation) and ``prediction`` (1 for a positive margin, else 0)."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = dot(
            "_inputs",
            self.getOrDefault(self.coefficients),
            self.getOrDefault(self.intercept),
        )
        assembled_df = dataset.withColumn(
            "_inputs", assemble_vector(dataset, self.getInputCols())
        )
        scores = {
            "raw_0": -margin,
            "raw_1": margin,
            "prediction": (margin > 0).cast("int"),
        }
        return assembled_df.withColumns(scores).drop("_inputs")


class LinearScorer(_LinearParams, Estimator):
    """Builds a model from pretrained coefficients, defaulting to zero for each input feature."""

    def _fit(self, dataset: DataFrame) -> LinearScorerModel:
        if self.isSet(self.coefficients):
            coefficients = self.getOrDefault(self.coefficients)
        else:
            coefficients = [0.0] * dataset.agg(
                F.max(F.size(assemble_vector(dataset, self.getInputCols())))
            ).first()[0]
        return LinearScorerModel(
            self.getInputCols(), coefficients, self.getOrDefault(self.intercept)
        )
