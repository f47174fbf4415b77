"""Reconcile the registrar's enrolment change log with portal events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, isnotnull, isnull, when

from termlens.operators.rows import filter_not_null
from termlens.schema import ENROLMENT_KEY


def reconcile_events(events: DataFrame, enrolment_records: DataFrame) -> DataFrame:
    """Find enrolment keys with no events (``never_active``) or no records (``unregistered``)."""
    event_counts = (
        filter_not_null(events, *ENROLMENT_KEY)
        .groupBy(ENROLMENT_KEY)
        .agg(count_distinct("event_id").alias("events"))
    )
    record_counts = enrolment_records.groupBy(ENROLMENT_KEY).agg(
        count("*").alias("records")
    )
    status = when(isnull("events"), "never_active").when(
        isnull("records"), "unregistered"
    )
    return (
        event_counts.join(record_counts, ENROLMENT_KEY, "full")
        .select(*ENROLMENT_KEY, status.alias("status"), "events", "records")
        .filter(isnotnull("status"))
        .fillna(0, ["events", "records"])
    )
