"""Build the 22-column weekly CSV export from portal events and the enrolment change log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from termlens.functions.numbers import format_mean_with_decimal_comma, zero_if_null
from termlens.operators.events import weekly_counters
from termlens.reports.register import current_enrolments
from termlens.schema import (
    ATTRIBUTE_COLUMNS,
    COUNTER_COLUMNS,
    ENROLMENT_KEY,
    MEAN_COLUMN_BY_COUNTER,
    TERM_WEEK_RANGE,
    USER_LOGS,
)
from termlens.sources.csv_files import read_trusted_csv, write_csv


def weekly_export(
    events: DataFrame,
    enrolment_records: DataFrame,
    weeks: tuple[int, int] = TERM_WEEK_RANGE,
) -> DataFrame:
    """Return one log row per registered enrolment and week, including weeks with no activity.

    Rows use the enrolment's current attributes. Running means start at the first week of ``weeks``.
    """
    first_week, last_week = weeks
    if first_week > last_week:
        raise ValueError(
            f"the weeks {first_week} to {last_week} are in the wrong order"
        )
    week = col("num_week")
    # Each week-to-counters map has at most 53 entries. Join it before exploding the weeks so that
    # the wide rows are built after the last shuffle.
    counters_by_week = map_from_entries(
        collect_list(struct(week, struct(COUNTER_COLUMNS)))
    )
    enrolment_counters = (
        weekly_counters(events)
        .groupBy(ENROLMENT_KEY)
        .agg(counters_by_week.alias("calendar"))
    )
    week_counters = try_element_at("calendar", week)
    weekly_rows = (
        current_enrolments(enrolment_records)
        .join(enrolment_counters, ENROLMENT_KEY, "left")
        .withColumn("num_week", explode(sequence(lit(first_week), lit(last_week))))
        .select(
            *ENROLMENT_KEY,
            week,
            *ATTRIBUTE_COLUMNS,
            *(
                zero_if_null(week_counters[counter]).cast("int").alias(counter)
                for counter in COUNTER_COLUMNS
            ),
        )
    )
    cumulative_window = (
        Window.partitionBy(ENROLMENT_KEY)
        .orderBy(week)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        mean: F.sum(counter).over(cumulative_window)
        for counter, mean in MEAN_COLUMN_BY_COUNTER.items()
    }
    running_means = {
        mean: format_mean_with_decimal_comma(col(mean), week - first_week + 1)
        for mean in running_totals
    }
    return (
        weekly_rows.withColumns(running_totals)
        .withColumns(running_means)
        .select(USER_LOGS.fieldNames())
    )


def build_export(
    events: DataFrame,
    enrolment_records: DataFrame,
    output_dir: str,
    weeks: tuple[int, int] = TERM_WEEK_RANGE,
) -> DataFrame:
    """Write ``weekly_export`` as CSV to a new directory and read it back."""
    write_csv(weekly_export(events, enrolment_records, weeks), output_dir)
    return read_trusted_csv(events.sparkSession, output_dir, USER_LOGS)


def reconcile(exported: DataFrame, loaded: DataFrame) -> DataFrame:
    """Compare weekly row and event counts between an export and the data loaded downstream."""

    def aggregate_by_week(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("num_week").agg(
            count("*").alias(f"{prefix}_rows"), F.sum("s_all").alias(f"{prefix}_events")
        )

    return (
        aggregate_by_week(exported, "exported")
        .join(aggregate_by_week(loaded, "loaded"), "num_week", "full")
        .fillna(0)
    )
