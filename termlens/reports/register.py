"""Views of the registrar's change log, where each record is a full snapshot of one enrolment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, posexplode, struct

from termlens.functions.codes import GRADES, is_grade
from termlens.operators.ordered import with_ordered_window_columns
from termlens.operators.ranking import latest_per_key
from termlens.operators.rows import filter_not_null
from termlens.schema import ENROLMENT_KEY

_TRACKED_COLUMNS = ("namer_level", "name_osno")


def current_enrolments(records: DataFrame) -> DataFrame:
    """Return each enrolment's latest record by ``effective_at``, then highest ``record_id``."""
    return latest_per_key(records, ENROLMENT_KEY, ["effective_at", "record_id"])


def build_grade_history(
    records: DataFrame, tracked: Sequence[str] = _TRACKED_COLUMNS
) -> DataFrame:
    """Build each enrolment's SCD Type 2 history of ``tracked`` columns (default: grade, funding).

    Each version is valid from ``valid_from`` until ``valid_to``, which is null for the current one.
    """
    effective_at = col("effective_at")
    state = struct(*tracked)
    window_args = {
        "keys": ENROLMENT_KEY,
        "chunk": effective_at.cast("date"),
        "order": ["effective_at"],
    }
    snapshots = latest_per_key(
        records.select(*ENROLMENT_KEY, "effective_at", "record_id", *tracked),
        keys=[*ENROLMENT_KEY, "effective_at"],
        order=["record_id"],
    )
    changes = with_ordered_window_columns(
        snapshots, **window_args, previous={"before": state}
    ).filter(~state.eqNullSafe(col("before")))
    periods = with_ordered_window_columns(
        changes,
        **window_args,
        following={"valid_to": effective_at},
        running={"version": lit(1)}
    )
    return periods.select(
        *ENROLMENT_KEY,
        col("version").cast("int"),
        *tracked,
        effective_at.alias("valid_from"),
        "valid_to"
    )


def compute_daily_grade_distribution(records: DataFrame) -> DataFrame:
    """Compute a snapshot of the grade distribution for each day on which any grade changed.

    For each of the four grades, ``given`` and ``taken_back`` count that day's assignments and
    removals, and ``enrolments`` is the end-of-day total.
    """
    periods = build_grade_history(records, tracked=["namer_level"]).filter(is_grade())
    boundaries = posexplode(array("valid_from", "valid_to")).alias("is_end", "time")

    def count_grade_changes(grade: int) -> Column:
        matches_grade = col("namer_level") == str(grade)
        return struct(
            lit(str(grade)).alias("namer_level"),
            count_if(matches_grade & (col("is_end") == 0)).alias("given"),
            count_if(matches_grade & (col("is_end") == 1)).alias("taken_back"),
        )

    daily_changes = (
        filter_not_null(periods.select("namer_level", boundaries), "time")
        .groupBy(col("time").cast("date").alias("day"))
        .agg(array(*map(count_grade_changes, GRADES)).alias("moves"))
        .select("day", inline("moves"))
    )
    cumulative_window = Window.partitionBy("namer_level").orderBy("day")
    running_count = F.sum(col("given") - col("taken_back")).over(cumulative_window)
    return daily_changes.select(
        "namer_level", "day", "given", "taken_back", running_count.alias("enrolments")
    )
