"""Jobs that benchmark the forest with baselines, alternative models and cross-validation."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwood.columns import OUTCOME_COLUMNS, SERIES_KEYS, TARGET
from lagwood.models.boosting import BoostingSettings, fit_boosted_trees
from lagwood.models.linear import WhitenedDesign, fit_least_squares
from lagwood.models.quantile import fit_quantiles, pinball_loss
from lagwood.models.serving import with_outcome
from lagwood.models.training import fit_forest
from lagwood.operators.metrics import naive_predictions, regression_metrics
from lagwood.operators.splits import split_forward_chaining_fold, is_test, is_train
from lagwood.plans.samples import Samples, split_features
from lagwood.plans.training import build_metrics_record
from lagwood.session import run_concurrently
from lagwood.sources.outputs import Outputs

N_FOLDS = 4
TAIL_PERCENTS = (5, 50, 95)


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three naive baselines on each series' test rows."""
    keys = [*SERIES_KEYS, "baseline"]
    metrics = regression_metrics(
        naive_predictions(split_features(spark, data_dir)), keys
    )
    return metrics.select(*keys, F.col("n").alias("n_test"), "mse", "rmse", "r2")


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares baseline and evaluate it on the same test rows as the forest."""
    samples = Samples.prepare(spark, data_dir)
    design = WhitenedDesign.measure(samples.train, samples.features)
    model = fit_least_squares(design)
    scored_df = with_outcome(samples.test.withColumn("predicted", model.prediction))
    n_train = F.lit(design.n_rows).cast("bigint").alias("n_train")
    return regression_metrics(scored_df).select(
        n_train, F.col("n").alias("n_test"), *model.as_columns(), "mse", "r2"
    )


def tail_quantile_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 5%, 50% and 95% quantiles of the price change, and check their test coverage."""
    samples = Samples.prepare(spark, data_dir)
    design = WhitenedDesign.measure(samples.train, samples.features)
    quantiles = [percent / 100 for percent in TAIL_PERCENTS]
    models = fit_quantiles(samples.train, design, quantiles)

    reports = []
    for percent, quantile, model in zip(TAIL_PERCENTS, quantiles, models):
        loss = pinball_loss(F.col(TARGET) - model.prediction, quantile)
        covered = (F.col(TARGET) <= model.prediction).cast("double")
        reports.append(
            F.struct(
                F.lit(percent).alias("percent"),
                F.count_if(is_train()).alias("n_train"),
                F.count_if(is_test()).alias("n_test"),
                *model.as_columns(),
                F.avg(F.when(is_train(), loss)).alias("train_loss"),
                F.avg(F.when(is_test(), loss)).alias("test_loss"),
                F.avg(F.when(is_test(), covered)).alias("test_coverage"),
            )
        )
    return samples.usable.rows.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )


def boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees as an alternative to the forest and return test predictions.

    Writes the Spark ML pipeline ``model`` and ``metrics`` (with hyperparameters) under ``boosted``.
    """
    writer = Outputs.open(spark, output_dir, "boosted_trees").subfolder("boosted")
    settings = BoostingSettings()
    samples = Samples.prepare(spark, data_dir, settings.features)
    model = fit_boosted_trees(samples.train, settings)
    scored_df = with_outcome(model.transform(samples.test))
    predictions = scored_df.select(
        *SERIES_KEYS, "row_idx", *settings.features, *OUTCOME_COLUMNS
    )

    params = {
        name: F.lit(value)
        for name, value in asdict(settings).items()
        if name != "features"
    }
    write_tasks = [
        partial(model.write().overwrite().save, writer.path("model")),
        partial(
            writer.json,
            "metrics",
            build_metrics_record(samples, predictions).withColumns(params),
        ),
    ]
    run_concurrently(spark, write_tasks)
    return predictions


def forward_chaining_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the base forest on four chronological folds, each trained on earlier rows only."""
    usable_df = Samples.prepare(
        spark, data_dir, also=["position", "n_rows"]
    ).usable.rows

    def evaluate(fold: int) -> DataFrame:
        split_df = split_forward_chaining_fold(usable_df, fold, N_FOLDS)
        train_df = split_df.where(is_train())
        test_df = split_df.where(is_test())
        n_train = train_df.count()
        if n_train:
            scored_df = fit_forest(train_df).predict(test_df)
        else:
            scored_df = test_df.withColumn("predicted", F.lit(None).cast("double"))
        return regression_metrics(with_outcome(scored_df)).select(
            F.lit(fold).alias("fold"),
            F.lit(n_train).cast("bigint").alias("n_train"),
            F.col("n").alias("n_test"),
            "actual_variance",
            "mse",
            "r2",
        )

    fold_metrics = run_concurrently(
        spark, (partial(evaluate, fold) for fold in range(1, N_FOLDS + 1))
    )
    return reduce(DataFrame.unionByName, fold_metrics).where(
        "n_train > 0 AND n_test > 0"
    )
