"""Regression estimators of arrival delay and their tuning.

All models are MLlib estimators with their settings pinned, so a fit depends
only on its data and seed.  Fitting is distributed: a linear fit is one
aggregation of cross-products over the rows, every tree level one histogram
aggregation; only coefficients, split rules and scalar metrics reach the
driver.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.regression import GBTRegressor, LinearRegression, LinearRegressionModel, RandomForestRegressor
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.operators.moments import moments_by_fold

# Regularisation values compared by cross-validation.
REG_GRID = (0.1, 1.0, 10.0)

MODEL_SEED = 42


def lasso(label: str, features: str = "features", reg_param: float = 0.1, max_iter: int = 100) -> LinearRegression:
    """Least squares with an unpenalised intercept plus ``reg_param * sum(sigma_j |w_j|)``.

    ``elasticNetParam=1`` makes the penalty pure L1; standardisation scales
    each weight's penalty by its feature's standard deviation.  The normal
    solver aggregates the feature cross-products in a single pass over the
    rows and runs the L1 quasi-Newton iterations on that small summary, so a
    fit costs one pass instead of one pass per iteration (the feature count
    stays far below the solver's 4096 limit).
    """
    return LinearRegression(
        solver="normal",
        featuresCol=features,
        labelCol=label,
        predictionCol="prediction",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=1.0,
        standardization=True,
        fitIntercept=True,
        tol=1e-6,
    )


def cross_validated_lasso(
    train: DataFrame,
    label: str,
    fold_col: str,
    features: str = "features",
    reg_grid: tuple[float, ...] = REG_GRID,
    folds: int = 3,
    max_iter: int = 100,
) -> CrossValidatorModel:
    """Choose the regularisation by mean fold RMSE, then refit on all of ``train``.

    Folds come from ``fold_col`` (a hash of the row key), so they are the
    same on every run and layout.  Ties go to the first, smaller value.  One pass over
    ``train`` sums up each fold; every fit and error follows from these sums.
    """
    found = moments_by_fold(train, label, features, fold_col)
    empty = [fold for fold in range(folds) if fold not in found]
    if empty or folds < 2:
        raise ValueError(f"cannot cross-validate: no rows in folds {empty} of {folds}")
    lr = lasso(label, features, reg_grid[0], max_iter).setWeightCol("weight")

    def fitted(left_out: int | None, reg_grid: tuple[float, ...]) -> list[LinearRegressionModel]:
        known = reduce(add, (found[fold] for fold in range(folds) if fold != left_out))
        rows = known.as_rows(train.sparkSession, label, features)
        return [lr.fit(rows, {lr.regParam: float(reg_param)}) for reg_param in reg_grid]

    def fold_errors(fold: int) -> list[float]:
        return [found[fold].rmse(model) for model in fitted(fold, reg_grid)]

    means = [sum(errors) / folds for errors in zip(*map(fold_errors, range(folds)))]
    best = min(range(len(means)), key=means.__getitem__)
    return CrossValidatorModel(fitted(None, reg_grid[best : best + 1])[0], means)


def random_forest(
    label: str, features: str = "indexed", max_bins: int = 32, seed: int = MODEL_SEED, trees: int = 20
) -> RandomForestRegressor:
    """Forest of bootstrap regression trees, depth 5, a third of the features per split."""
    return RandomForestRegressor(
        featuresCol=features,
        labelCol=label,
        numTrees=trees,
        maxDepth=5,
        maxBins=max_bins,
        featureSubsetStrategy="onethird",
        bootstrap=True,
        subsamplingRate=1.0,
        impurity="variance",
        seed=seed,
    )


def boosted_trees(
    label: str, features: str = "indexed", max_bins: int = 32, seed: int = MODEL_SEED, iterations: int = 10
) -> GBTRegressor:
    """Gradient-boosted regression trees on squared error: depth 5, step 0.1, all features."""
    return GBTRegressor(
        featuresCol=features,
        labelCol=label,
        maxIter=iterations,
        maxDepth=5,
        maxBins=max_bins,
        stepSize=0.1,
        lossType="squared",
        featureSubsetStrategy="all",
        subsamplingRate=1.0,
        seed=seed,
    )


def one_feature_lasso_path(df: DataFrame, x: str, y: str, reg_grid: tuple[float, ...] = REG_GRID) -> DataFrame:
    """Exact one-feature Lasso of ``y`` on ``x`` for each regularisation value.

    With standardised penalty ``lambda * s * |w|`` the optimum is
    ``w = sign(c) * max(|c| / s - lambda, 0) / s`` and ``b = mean(y) - w * mean(x)``,
    with ``c`` the population covariance and ``s`` the population standard
    deviation of ``x``; a constant ``x`` has slope 0.  One aggregation pass serves every value.
    """
    stats = df.where(F.col(x).isNotNull() & ~F.isnan(x)).agg(
        F.covar_pop(x, y).alias("c"),
        F.stddev_pop(x).alias("s"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.count(F.lit(1)).alias("rows"),
    )
    grid = F.explode(F.array(*[F.lit(float(r)) for r in reg_grid])).alias("reg_param")
    fitted = F.signum("c") * F.greatest(F.abs("c") / F.col("s") - F.col("reg_param"), F.lit(0.0)) / F.col("s")
    slope = F.when(F.col("s") > 0, fitted).otherwise(F.lit(0.0))
    return (
        stats.select(grid, "c", "s", "mx", "my", "rows")
        .withColumn("slope", slope)
        .select(
            "reg_param", "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"), "rows"
        )
    )
