"""Standard scaling and least-squares regression, both fitted from the training set's moments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.literals import sql_double
from pricewright.operators.frames import create_local_dataframe
from pricewright.operators.moments import Moments

# Relative singular value cutoff below which the scaled features are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler using the population standard deviation, or 1 for constant features."""

    features: list[str]
    means: list[float]
    scales: list[float]

    @classmethod
    def fit(cls, train_moments: Moments, features: Sequence[str]) -> Scaler:
        """Fit a scaler for `features` from the training moments."""
        indices = [train_moments.columns.index(name) for name in features]
        stddev = train_moments.deviation[indices]
        scales = np.where(stddev > 0, stddev, 1.0)
        return cls(
            list(features), train_moments.mean[indices].tolist(), scales.tolist()
        )

    def z_scores(self) -> list[str]:
        """Return one z-score SQL expression per feature."""
        return [
            f"(({name} - {sql_double(mean)}) / {sql_double(scale)})"
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `z_<feature>` for every feature."""
        scaled_exprs = (
            f"{z} AS z_{name}" for name, z in zip(self.features, self.z_scores())
        )
        return df.selectExpr("*", *scaled_exprs)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its training mean and scale."""
        rows = zip(self.features, self.means, self.scales)
        return create_local_dataframe(
            spark, rows, "feature STRING, train_mean DOUBLE, train_scale DOUBLE"
        )


@dataclass(frozen=True)
class LinearModel:
    """Least squares with an intercept on scaled features. Predicts null if fitted on no rows."""

    scaler: Scaler
    coefficients: list[float]
    intercept: float | None

    @classmethod
    def fit(
        cls, train_moments: Moments, features: Sequence[str], target: str
    ) -> LinearModel:
        """Solve the normal equations. Constant features get 0; collinear ones share a weight."""
        scaler = Scaler.fit(train_moments, features)
        target_idx = train_moments.columns.index(target)
        indices = np.array(
            [train_moments.columns.index(name) for name in features], int
        )
        stddev = train_moments.deviation
        has_variance = (stddev > 0) & np.isfinite(stddev)
        active = has_variance[indices] & has_variance[target_idx]

        scales = stddev[indices[active]]
        feature_corr = train_moments.covariance[
            np.ix_(indices[active], indices[active])
        ] / np.outer(scales, scales)
        target_cov = train_moments.covariance[indices[active], target_idx] / scales
        coefficients = np.zeros(len(features))
        coefficients[active] = np.linalg.lstsq(
            feature_corr, target_cov, rcond=_COLLINEARITY_TOLERANCE
        )[0]
        intercept = (
            float(train_moments.mean[target_idx]) if train_moments.count else None
        )
        return cls(scaler, coefficients.tolist(), intercept)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> LinearModel:
        """Deserialize a model from the output of `dataclasses.asdict`."""
        return cls(Scaler(**data["scaler"]), data["coefficients"], data["intercept"])

    def prediction(self) -> str:
        """Return the prediction as a SQL expression over the unscaled features."""
        terms = (
            f"{sql_double(c)} * {z}"
            for c, z in zip(self.coefficients, self.scaler.z_scores())
        )
        return f"({' + '.join([sql_double(self.intercept), *terms])})"

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with the coefficient and scaling parameters needed to predict."""
        scaler = self.scaler
        terms = zip(scaler.features, self.coefficients, scaler.means, scaler.scales)
        return create_local_dataframe(
            spark,
            [("intercept", self.intercept, None, None), *terms],
            "term STRING, coefficient DOUBLE, train_mean DOUBLE, train_scale DOUBLE",
        )
