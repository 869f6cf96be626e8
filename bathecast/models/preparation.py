"""Feature imputation and scaling.

To avoid data leakage, both must be fitted on a model's own training rows only. Each row therefore appears
once per training ``slice`` it belongs to, and all slices are aggregated in the same passes.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.models.newton import safe_stddev
from bathecast.operators.columns import to_double_array, column_name_at, quoted
from bathecast.operators.ranking import compute_exact_medians

# The approximate median has a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


@dataclass(frozen=True)
class FeatureScale:
    """Preprocessing parameters for one feature: impute nulls with ``median``, then apply ``(value - mean) / std``."""

    feature: str
    median: float
    mean: float
    std: float = 1.0

    def sql(self, columns: Sequence[str]) -> str:
        """Return SQL that imputes and scales the feature, treating it as null if it is not in ``columns``."""
        value = quoted(self.feature) if self.feature in columns else "null"
        return f"(coalesce(double({value}), {self.median!r}D) - {self.mean!r}D) / {self.std!r}D"


def assemble_features(df: DataFrame, scales: Sequence[FeatureScale]) -> Column:
    """Assemble the imputed and scaled features of ``df`` into one array column."""
    columns = df.columns
    return F.expr(
        f"cast(array({', '.join(scale.sql(columns) for scale in scales)}) as array<double>)"
    )


def double_array(values: Sequence[float]) -> Column:
    """Return a literal array of doubles."""
    return F.expr(
        f"cast(array({', '.join(f'{value!r}D' for value in values)}) as array<double>)"
    )


def linear_margin(
    inputs: Column, intercept: float, coefficients: Sequence[float]
) -> Column:
    """Return the intercept plus the dot product of the coefficients and the input array."""
    products = F.zip_with(
        inputs,
        double_array(coefficients),
        lambda value, coefficient: value * coefficient,
    )
    return F.aggregate(
        products, F.lit(intercept), lambda total, product: total + product
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per input row and feature, with its ``position`` in ``features`` and nullable ``value``."""
    # Spark only includes a generator in whole-stage codegen if its input has few columns.
    packed = df.select(*id_columns, to_double_array(features).alias("_values"))
    return packed.select(
        *id_columns, F.posexplode("_values").alias("position", "value")
    )


def feature_name(features: Sequence[str]) -> Column:
    """Map the ``position`` column from :func:`unpivot_features` to the feature name."""
    return column_name_at(features, "position").alias("feature")


def fit_median_centering(
    train_df: DataFrame, features: Sequence[str]
) -> dict[int, list[FeatureScale]]:
    """Fit median imputation and centering per slice, without rescaling. A model's intercept absorbs the shift.

    Features that are entirely null in a slice are omitted from it.
    """
    scales = defaultdict(list)
    medians = compute_exact_medians(
        unpivot_features(train_df, features, "slice"), ["slice", "position"]
    )
    for slice_id, position, median in sorted(medians.collect()):
        scales[slice_id].append(FeatureScale(features[position], median, mean=median))
    return scales


def fit_standardization(
    train_df: DataFrame, features: Sequence[str]
) -> dict[int, list[FeatureScale]]:
    """Fit median imputation followed by scaling to zero mean and unit variance, per slice.

    Features that are entirely null in a slice are omitted from it.
    """
    keys = ["slice", "position"]
    values = unpivot_features(train_df, features, "slice")
    moments = values.groupBy(*keys).agg(
        F.count("value") / F.count("*"), F.avg("value"), F.var_pop("value")
    )
    summaries = moments.join(compute_exact_medians(values, keys), keys)
    scales = defaultdict(list)
    for slice_id, position, non_null_rate, observed_mean, variance, median in sorted(
        summaries.collect()
    ):
        # Compute the moments of the mixture of observed values and imputed medians.
        offset = observed_mean - median
        mean = median + non_null_rate * offset
        stddev = math.sqrt(
            non_null_rate * variance
            + non_null_rate * (1 - non_null_rate) * offset * offset
        )
        scales[slice_id].append(
            FeatureScale(features[position], median, mean, safe_stddev(stddev, mean))
        )
    return scales


def standardize_features(
    df: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return one row per input row and feature, with its standardised value ``z`` and an ``imputed`` flag."""
    scales = fit_standardization(df.withColumn("slice", F.lit(0)), features)[0]
    names = [scale.feature for scale in scales]
    values = unpivot_features(
        df.withColumn("inputs", assemble_features(df, scales)), names, *keys, "inputs"
    )
    return values.select(
        *keys,
        feature_name(names),
        F.col("value").isNull().alias("imputed"),
        F.get("inputs", "position").alias("z"),
    )


def estimate_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's non-null count, null count and approximate median in a single pass."""
    summary = (
        unpivot_features(df, features)
        .groupBy("position")
        .agg(
            F.count("value").alias("n_values"),
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            F.percentile_approx("value", 0.5, _PERCENTILE_ACCURACY).alias(
                "approx_median"
            ),
        )
    )
    return summary.filter("n_values > 0").select(
        feature_name(features), "n_values", "n_missing", "approx_median"
    )
