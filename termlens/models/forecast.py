"""Forecast next week's event count for each student and course."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lead,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from termlens.models.training import held_out, linear_score, report_metrics, train
from termlens.operators.logs import filter_valid_weeks, deduplicate_weekly_rows
from termlens.operators.rows import filter_not_null
from termlens.schema import ENROLMENT_KEY, LOG_KEY
from termlens.sources.workspace import materialize

_RECENT_WEEKS = 4
_FEATURES = ["root", "recent_level", "term_level"]


def forecast_inputs(logs: DataFrame) -> DataFrame:
    """Return ``s_all``, the ``next_s_all`` label and historical features per enrolment and week.

    Moving averages use square roots, so that a burst of scripted events does not dominate them.
    """
    week_window = Window.partitionBy(ENROLMENT_KEY).orderBy("num_week")

    def moving_average(frame_start: int) -> Column:
        return (
            avg("root").over(week_window.rowsBetween(frame_start, Window.currentRow))
            ** 2
        )

    has_next_week = lead("num_week").over(week_window) == col("num_week") + 1
    return (
        deduplicate_weekly_rows(
            filter_not_null(filter_valid_weeks(logs), "s_all"), "s_all"
        )
        .withColumn("root", sqrt(greatest("s_all", lit(0))))
        .withColumns(
            {
                "recent_level": moving_average(1 - _RECENT_WEEKS),
                "term_level": moving_average(Window.unboundedPreceding),
                "next_s_all": when(has_next_week, lead("s_all").over(week_window)),
            }
        )
    )


def forecasts(inputs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Apply a model to ``forecast_inputs``, falling back to this week's count without one."""
    score = linear_score(model) if model else col("s_all")
    return inputs.select(
        *LOG_KEY,
        held_out().alias("held_out"),
        "s_all",
        "next_s_all",
        greatest(score, lit(0.0)).alias("forecast"),
    )


def forecast_next_week(logs: DataFrame, folder: str) -> DataFrame:
    """Train a linear forecasting model, save it under ``folder`` and apply it to every week."""
    inputs = materialize(forecast_inputs(logs))
    estimator = LinearRegression(solver="normal", regParam=0.001)
    predictions = forecasts(
        inputs, train(inputs, _FEATURES, col("next_s_all"), estimator, folder)
    )

    def rmse(prediction_col: str) -> Column:
        return sqrt(
            avg(F.pow(col("next_s_all").cast("double") - col(prediction_col), 2))
        )

    metrics = predictions.filter("held_out").agg(
        count("next_s_all").alias("examples"),
        rmse("forecast").alias("root_mean_squared_error"),
        rmse("s_all").alias("repeat_last_week_error"),
        stddev_pop("next_s_all").alias("best_constant_error"),
    )
    report_metrics(metrics, folder)
    return predictions
