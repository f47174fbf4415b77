"""Shared model utilities: holdout split, training, persistence and metrics reporting."""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from termlens.errors import SourceError
from termlens.sources import folders
from termlens.sources.stored import StoredTable

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def held_out() -> Column:
    """Return whether a row is in the holdout set. All of a student's rows are in the same split."""
    return col("userid") % HOLDOUT_MODULUS == 0


def train(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    estimator: Estimator,
    folder: str,
) -> PipelineModel | None:
    """Fit a model on the labelled examples outside the holdout set and save it under ``folder``.

    Each run writes a new version, committed by a ``_SUCCESS`` marker. Returns None if there are
    no training examples.
    """
    spark, model = examples.sparkSession, None
    version_path = folders.get_next_numbered_path(spark, folder, "version")
    train_df = examples.filter(~held_out() & label.isNotNull())
    if train_df.isEmpty():
        log.warning("nothing to learn from, so %s holds no model", version_path)
    else:
        stages = [
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            estimator,
        ]
        model = Pipeline(stages=stages).fit(
            train_df.withColumn("label", label.cast("double"))
        )
        model.save(f"{version_path}/model")
    folders.write_text(spark, f"{version_path}/_SUCCESS", "")
    return model


def linear_score(model: PipelineModel) -> Column:
    """Return a trained model's linear predictor: the intercept plus the weighted features.

    A column expression is compiled with the rest of the query, whereas ``transform`` would
    build a vector for every row and ship the whole model to every task.
    """
    assembler, linear_model = model.stages
    weights = zip(
        assembler.getInputCols(), linear_model.coefficients.toArray().tolist()
    )
    return sum(
        (col(name) * weight for name, weight in weights), lit(linear_model.intercept)
    )


def load_model(folder: str) -> PipelineModel | None:
    """Load the model of the latest completed training run in ``folder``, or None if it has none."""
    spark = SparkSession.active()
    for version_path in folders.list_numbered_folders(spark, folder, "version"):
        if folders.exists(spark, f"{version_path}/_SUCCESS"):
            model_path = f"{version_path}/model"
            return (
                PipelineModel.load(model_path)
                if folders.exists(spark, model_path)
                else None
            )
    raise SourceError(f"no model is stored in {folder}")


def report_metrics(metrics: DataFrame, folder: str) -> None:
    """Write one row of holdout metrics to the ``quality`` table under ``folder`` and log it."""
    table = StoredTable(metrics.sparkSession, f"{folder}/quality")
    table.replace(metrics)
    log.info("held-out quality of %s: %s", folder, table.read().first().asDict())
