"""Score the current term, which has only raw events, with a model trained on a completed term."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from termlens.functions.numbers import zero_if_null
from termlens.models.outcomes import (
    EARLY_WEEK,
    failure_risks,
    compute_roc_auc,
    risk_inputs,
)
from termlens.models.training import load_model, report_metrics
from termlens.operators.events import filter_course_events, with_week
from termlens.plans.export import weekly_export
from termlens.schema import ENROLMENT_KEY, TERM_WEEK_RANGE
from termlens.sources.stored import StoredTable


def score_live_term(
    events: DataFrame,
    records: DataFrame,
    model_folder: str,
    target: str,
    last_week: int = EARLY_WEEK,
) -> DataFrame:
    """Predict each registered enrolment's failure ``risk`` from its events up to ``last_week``.

    Events are first aggregated into the weekly format used for training, including inactive weeks.
    ``failed`` reflects the current gradebook grade and does not affect the risk. The ``scores`` and
    their ``quality`` metrics on graded enrolments overwrite any previous output under ``target``.
    """
    events_to_date = with_week(filter_course_events(events)).filter(
        col("num_week") <= last_week
    )
    weekly = weekly_export(
        events_to_date, records, (min(TERM_WEEK_RANGE[0], last_week), last_week)
    )
    risks = failure_risks(risk_inputs(weekly, last_week), load_model(model_folder))
    counts = events_to_date.groupBy(ENROLMENT_KEY).agg(
        count_distinct("event_id").alias("events")
    )
    early_events = zero_if_null("events").alias("early_events")

    table = StoredTable(events.sparkSession, f"{target}/scores")
    scores = risks.join(counts, ENROLMENT_KEY, "left")
    table.replace(scores.select(*ENROLMENT_KEY, early_events, "failed", "risk"))
    report_metrics(compute_roc_auc(table.read()), target)
    return table.read()
