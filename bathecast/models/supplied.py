"""Score daily features with a user-supplied model, without retraining it."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import RFormulaModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.tuning import CrossValidatorModel, TrainValidationSplitModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.catalog import ECOLI_LIMIT
from bathecast.models.saved import COUNT_TARGET, WARNING_TARGET, validate_horizon
from bathecast.operators.columns import quoted
from bathecast.operators.joins import prevent_broadcast
from bathecast.plans.features import DAY_KEY

# For the pos_neg target, scores at or above this threshold are classified as safe.
_SAFE_THRESHOLD = 0.5


@dataclass(frozen=True, eq=False)
class SuppliedModel:
    """A user-supplied ``model`` with its ``name``, ``target`` and ordered input ``features``.

    Supported model types:

    - A formula over the features: a ``Column``, a SQL expression, or a function that takes them as Columns.
    - A Spark ML ``Transformer``, such as a ``PipelineModel`` or the result of hyperparameter tuning. If its first
      stage reads a single column that is not a feature, the features are assembled into that vector column, with
      nulls as NaN. The output is read from ``output_column``, which defaults to the last stage's output column.
      For vector outputs, such as ``probability``, the last element is used.
    - Any object whose ``predict`` accepts a pandas DataFrame, such as a scikit-learn estimator. It is serialized
      to the executors and called on batches of rows.

    For the ``ecoli`` target, the output is a count, and values up to ``ecoli_limit`` are safe. For ``pos_neg``,
    it is a boolean or the probability of safe water, and values of 0.5 or more are safe.
    """

    name: str
    target: str
    features: Sequence[str]
    model: Any
    output_column: str | None = None
    ecoli_limit: float = ECOLI_LIMIT

    def __post_init__(self) -> None:
        if self.target not in (COUNT_TARGET, WARNING_TARGET):
            raise ValueError(
                f"The target of {self.name} must be {COUNT_TARGET} or {WARNING_TARGET}."
            )
        if not len(self.features) or isinstance(self.features, str):
            raise ValueError(f"{self.name} needs a list of at least one feature.")
        if len(set(self.features)) < len(self.features):
            raise ValueError(f"{self.name} lists a feature twice.")
        is_formula = isinstance(self.model, Column | str) or callable(self.model)
        if not (
            is_formula
            or isinstance(self.model, Transformer)
            or hasattr(self.model, "predict")
        ):
            raise TypeError(
                f"{self.name} is neither a formula nor a fitted model, but a {type(self.model).__name__}."
            )

    def score(self, features_df: DataFrame, horizon_days: int = 1) -> DataFrame:
        """Return a ``score`` and ``prediction`` per feature row, both null if the model gives no numeric output.

        The model receives only its declared features, matched by exact name. Missing features are passed as null.
        """
        validate_horizon(horizon_days)
        available_columns = set(features_df.columns) - set(DAY_KEY)
        feature_exprs = (
            f"double({quoted(name) if name in available_columns else 'null'}) AS {quoted(name)}"
            for name in self.features
        )
        output_df = self._outputs(
            features_df.selectExpr(
                f"struct({', '.join(DAY_KEY)}) AS _day", *feature_exprs
            )
        )
        score = F.nanvl(F.col("output").try_cast("double"), F.lit(None))
        return output_df.select(
            F.lit(self.name).alias("model_name"),
            "_day.site_id",
            F.col("_day.date").alias("feature_date"),
            F.date_add("_day.date", horizon_days).alias("prediction_date"),
            score.alias("score"),
            (
                score <= self.ecoli_limit
                if self.target == COUNT_TARGET
                else score >= _SAFE_THRESHOLD
            ).alias("prediction"),
        )

    def _outputs(self, input_df: DataFrame) -> DataFrame:
        """Return the model's ``output`` for each ``_day`` key."""
        if isinstance(self.model, Transformer):
            # A transformer may drop rows, so left join to report those days as unscored.
            return input_df.select("_day").join(
                prevent_broadcast(self._transformed(input_df)), "_day", "left"
            )
        return input_df.select("_day", self._expression().alias("output"))

    def _expression(self) -> Column:
        model = self.model
        columns = [F.col(quoted(name)) for name in self.features]
        if isinstance(model, Column | str):
            return F.expr(model) if isinstance(model, str) else model
        if not hasattr(model, "predict"):
            return F.lit(model(*columns))

        @F.pandas_udf("double")
        def predict(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(np.ravel(model.predict(batch))).astype("float64")

        return predict(F.struct(*columns))

    def _transformed(self, input_df: DataFrame) -> DataFrame:
        stages = _flatten_stages(self.model)
        vector_column = _get_first_param(stages[0], "inputCol", "featuresCol")
        # For an RFormulaModel, featuresCol is an output column rather than an input.
        if (
            vector_column
            and vector_column not in self.features
            and not isinstance(stages[0], RFormulaModel)
        ):
            assembler = VectorAssembler(
                inputCols=list(self.features),
                outputCol=vector_column,
                handleInvalid="keep",
            )
            input_df = assembler.transform(input_df)
        output = F.col(
            self.output_column
            or _get_first_param(stages[-1], "predictionCol", "outputCol")
            or "prediction"
        )
        output_df = self.model.transform(input_df).select(
            "_day", output.alias("output")
        )
        if isinstance(output_df.schema["output"].dataType, VectorUDT):
            return output_df.withColumn(
                "output", F.element_at(vector_to_array("output"), -1)
            )
        return output_df


def _flatten_stages(model: Transformer) -> list[Transformer]:
    """Return a model's stages in order, recursing into nested pipelines and the best models of tuning results."""
    if isinstance(model, CrossValidatorModel | TrainValidationSplitModel):
        return _flatten_stages(model.bestModel)
    if isinstance(model, PipelineModel):
        return [
            leaf_stage
            for stage in model.stages
            for leaf_stage in _flatten_stages(stage)
        ]
    return [model]


def _get_first_param(stage: Transformer, *names: str) -> str | None:
    """Return the value of the first named parameter that is defined on ``stage``, or None."""
    return next(
        (
            stage.getOrDefault(name)
            for name in names
            if stage.hasParam(name) and stage.isDefined(name)
        ),
        None,
    )
