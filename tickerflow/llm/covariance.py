"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame operations.

Each group's estimate is the mean and covariance of the fixed-size subset of rows whose covariance has the smallest
determinant, so outliers cannot mask themselves by inflating it. Fitting uses the concentration steps (C-steps) of
Rousseeuw and Van Driessen (1999) with deterministic initialisation, and regularisation as in Boudt et al. (2020).
"""

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.joins import broadcast_if_small

_GLOBAL_COHORT = "all rows"

# Width of the log-distance bins used to rank rows.
_BIN_WIDTH = 1 / 64

# A fit has converged when a step reduces its log-determinant by less than this.
_CONVERGENCE_TOLERANCE = 1e-3


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    terms = range(int(value) + 100)
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


class RobustCovariance:
    """Fits a robust centre and scatter matrix per ``cohort`` and computes Mahalanobis distances.

    ``resolutions`` maps each feature column to its smallest meaningful spread. The squared resolution is added to
    the feature's variance, which keeps the matrix invertible when a feature is constant in most rows.
    ``support_fraction`` is the fraction of a cohort used for its estimate. Each estimate is shrunk towards the global
    one, weighted as ``prior_weight`` rows, so large cohorts rely on their own data and small ones on the global fit.
    """

    def __init__(
        self,
        resolutions: Mapping[str, float],
        support_fraction: float = 0.6,
        prior_weight: int = 20,
    ):
        if not 0.5 <= support_fraction < 1:
            raise ValueError("support must be at least 0.5 and below 1")
        self._features = [F.col(name) for name in resolutions]
        self._floors = [resolution**2 for resolution in resolutions.values()]
        self._axes = range(len(resolutions))
        self._cells = [
            (row, column)
            for column, row in combinations_with_replacement(self._axes, 2)
        ]
        self._estimate = [f"centre_{i}" for i in self._axes] + [
            f"scatter_{i}_{j}" for i, j in self._cells
        ]
        self._support = support_fraction
        self._prior_rows = prior_weight
        # Consistency correction: the central subset of a normal sample underestimates the covariance.
        self._consistency = support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, len(self._axes)), len(self._axes) + 2
        )

    def fit(self, df: DataFrame) -> DataFrame:
        """Return one estimate per ``cohort``. Join the result to the data before using ``squared_distance``.

        Each iteration is one pass, with partial aggregation, over the unconverged cohorts. No iteration limit is
        needed: each step either converges or reduces the determinant, which the resolutions bound from below.
        """
        features_df = df.select(
            F.explode(F.array("cohort", F.lit(_GLOBAL_COHORT))).alias("cohort"),
            *self._features,
        )
        fits_df = broadcast_if_small(self._starts(features_df))
        while not fits_df.filter("moving").isEmpty():
            fits_df = broadcast_if_small(
                self._concentrate(features_df, fits_df.filter("moving")).unionByName(
                    fits_df.filter("NOT moving")
                )
            )
        return self._factorised(self._blended(fits_df))

    def squared_distance(self) -> Column:
        """Compute each row's squared Mahalanobis distance from its joined estimate by forward substitution."""
        whitened = []
        for i in self._axes:
            conditional_mean = sum(
                (F.col(f"factor_{i}_{j}") * whitened[j] for j in range(i)),
                F.col(f"centre_{i}"),
            )
            whitened.append(
                (self._features[i] - conditional_mean) / F.col(f"factor_{i}_{i}")
            )
        return sum(F.pow(value, 2) for value in whitened)

    def _starts(self, features_df: DataFrame) -> DataFrame:
        """Build two initial estimates per cohort: the empirical one, and a diagonal scatter centred on the medians."""
        x = self._features
        empirical = [F.avg(x[i]) for i in self._axes] + [
            F.covar_pop(x[i], x[j]) + self._floor(i, j) for i, j in self._cells
        ]
        diagonal = [F.percentile(F.round(x[i], 2), 0.5) for i in self._axes] + [
            self._floor(i, j) for i, j in self._cells
        ]
        estimates = (self._as_estimate(values) for values in (empirical, diagonal))
        cohorts_df = features_df.groupBy("cohort").agg(
            F.count("*").alias("size"), F.array(*estimates).alias("guesses")
        )
        initial_df = cohorts_df.select(
            "cohort", "size", F.posexplode("guesses").alias("start", "guess")
        )
        initial_df = self._factorised(
            initial_df.select("cohort", "start", "size", "guess.*")
        )
        return initial_df.withColumns(
            {"log_determinant": F.lit(math.inf), "moving": F.lit(True)}
        )

    def _concentrate(self, features_df: DataFrame, fits_df: DataFrame) -> DataFrame:
        """Run one C-step: refit each estimate on the support fraction of its cohort that is closest to it.

        Moments are aggregated per distance bin to avoid sorting a cohort's rows. All rows in the cutoff bin,
        including duplicates, get the same fractional weight.
        """
        deviations = [self._features[i] - F.col(f"centre_{i}") for i in self._axes]
        moments = {f"first_{i}": deviations[i] for i in self._axes}
        moments |= {
            f"second_{i}_{j}": deviations[i] * deviations[j] for i, j in self._cells
        }
        group_cols = [
            "cohort",
            "start",
            "size",
            "log_determinant",
            *(f"centre_{i}" for i in self._axes),
        ]
        bins_df = (
            features_df.join(fits_df, "cohort")
            .groupBy(
                *group_cols,
                F.floor(F.log1p(self.squared_distance()) / _BIN_WIDTH).alias("bin"),
            )
            .agg(
                F.count("*").alias("rows"),
                *(F.sum(value).alias(name) for name, value in moments.items()),
            )
        )
        support_size = F.col("size") * self._support
        preceding_rows = F.sum("rows").over(
            Window.partitionBy("cohort", "start").orderBy("bin")
        ) - F.col("rows")
        means_df = (
            bins_df.withColumn(
                "share",
                F.least((support_size - preceding_rows) / F.col("rows"), F.lit(1.0))
                / support_size,
            )
            .filter(F.col("share") > 0)
            .groupBy(*group_cols)
            .agg(*(F.sum(F.col("share") * F.col(name)).alias(name) for name in moments))
        )
        shift = [F.col(f"first_{i}") for i in self._axes]
        estimate = [F.col(f"centre_{i}") + shift[i] for i in self._axes] + [
            (F.col(f"second_{i}_{j}") - shift[i] * shift[j]) * self._consistency
            + self._floor(i, j)
            for i, j in self._cells
        ]
        refitted_df = self._factorised(
            means_df.withColumns(dict(zip(self._estimate, estimate))).drop(*moments)
        )
        log_determinant = 2 * sum(F.log(f"factor_{i}_{i}") for i in self._axes)
        is_improving = (
            log_determinant < F.col("log_determinant") - _CONVERGENCE_TOLERANCE
        )
        return refitted_df.withColumns(
            {"log_determinant": log_determinant, "moving": is_improving}
        )

    def _blended(self, fits_df: DataFrame) -> DataFrame:
        """Select each cohort's minimum-determinant fit and shrink it towards the global fit."""
        best_fit = F.min_by(
            F.struct("size", *self._estimate), F.struct("log_determinant", "start")
        )
        best_df = (
            fits_df.groupBy("cohort")
            .agg(best_fit.alias("fit"))
            .select("cohort", "fit.*")
        )
        prior = best_df.filter(
            F.col("cohort") == _GLOBAL_COHORT
        ).first() or dict.fromkeys(self._estimate, 0.0)
        weight = F.col("size") / (F.col("size") + self._prior_rows)
        shrunk_cols = (
            (weight * F.col(name) + (1 - weight) * prior[name]).alias(name)
            for name in self._estimate
        )
        return best_df.filter(F.col("cohort") != _GLOBAL_COHORT).select(
            "cohort", *shrunk_cols
        )

    def _factorised(self, fits_df: DataFrame) -> DataFrame:
        """Add the lower Cholesky factor of the scatter matrix."""
        for i, j in self._cells:
            residual_sql = " - ".join(
                [
                    f"scatter_{i}_{j}",
                    *(f"factor_{i}_{k} * factor_{j}_{k}" for k in range(j)),
                ]
            )
            factor_sql = (
                f"sqrt({residual_sql})"
                if i == j
                else f"({residual_sql}) / factor_{j}_{j}"
            )
            fits_df = fits_df.withColumn(f"factor_{i}_{j}", F.expr(factor_sql))
        return fits_df

    def _floor(self, row: int, column: int) -> Column:
        return F.lit(self._floors[row] if row == column else 0.0)

    def _as_estimate(self, values: list[Column]) -> Column:
        return F.struct(
            *(value.alias(name) for value, name in zip(values, self._estimate))
        )
