"""Ingestion checks for late-arriving events and duplicate files."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count, count_if, left, lit, sha2

from termlens.functions.clock import MICROSECOND, count_whole_units
from termlens.operators.events import WEEK_GRACE_PERIOD, is_late_event, with_week
from termlens.operators.joins import skew_aware_join
from termlens.operators.rows import filter_not_null
from termlens.sources.csv_records import is_data_record


def compute_delivery_lag(
    events: DataFrame, grace_period: timedelta = WEEK_GRACE_PERIOD
) -> DataFrame:
    """Compute weekly delivery lag metrics, including how many events miss the ``grace_period``."""
    lag = col("received_at") - col("occurred_at")
    deliveries = filter_not_null(events, "occurred_at").groupBy(
        "event_id", "occurred_at", "received_at"
    )
    return (
        with_week(deliveries.count())
        .groupBy("num_week")
        .agg(
            count("*").alias("events"),
            F.sum(col("count") - 1).alias("repeated_deliveries"),
            count_if(lag < lit(timedelta(0))).alias("clock_ahead"),
            count_if(lag > lit(timedelta(hours=1))).alias("over_an_hour"),
            count_if(is_late_event(grace_period)).alias("after_closing"),
            (count_whole_units(F.max(lag), MICROSECOND) / 1e6).alias(
                "longest_lag_seconds"
            ),
        )
    )


def find_duplicate_files(records: DataFrame) -> DataFrame:
    """Find duplicate CSV files, ignoring record order and headers.

    The file whose name sorts first is treated as the original. Loads track files by name, so they
    would ingest a duplicate's rows again. Files are compared by the sum of their record hashes,
    which supports partial aggregation, so no file is ever collected into one task.
    """
    record_hash = conv(left(sha2("record_text", 256), lit(16)), 16, 10).cast(
        "decimal(28,0)"
    )
    content_key = ["records", "fingerprint"]
    fingerprints = (
        records.filter(is_data_record())
        .groupBy("file_name")
        .agg(count("*").alias("records"), F.sum(record_hash).alias("fingerprint"))
    )
    originals = fingerprints.groupBy(content_key).agg(
        F.min("file_name").alias("copy_of")
    )
    duplicates = skew_aware_join(fingerprints, originals, content_key).filter(
        "file_name != copy_of"
    )
    return duplicates.select("file_name", "copy_of", "records")
