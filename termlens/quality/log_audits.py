"""Data quality audits of the weekly log as loaded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    isnull,
    lag,
    least,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    translate,
    trim,
    upper,
    when,
)
from pyspark.sql.types import IntegralType

from termlens.functions.codes import FUNDING_LABELS, is_grade
from termlens.functions.numbers import zero_if_null, has_multiple_values
from termlens.functions.week_sets import (
    consecutive_week_ranges,
    collect_week_set,
    week_range_set,
    exclude_weeks,
)
from termlens.operators.crowding import split_skewed_keys
from termlens.operators.joins import skew_aware_join
from termlens.operators.logs import (
    filter_valid_weeks,
    filter_valid_enrolments,
    deduplicate_weekly_rows,
    with_depart_id,
    with_department,
    with_department_key,
    with_numeric_means,
)
from termlens.operators.rules import count_violations
from termlens.schema import (
    ATTRIBUTE_COLUMNS,
    EVENT_NAME_BY_COUNTER,
    COUNTER_COLUMNS,
    ENROLMENT_KEY,
    LOG_KEY,
    MEAN_COLUMN_BY_COUNTER,
    MEAN_COLUMNS,
    YEAR_WEEK_RANGE,
)

# Uppercase Latin letters and their Cyrillic homoglyphs.
_LATIN_HOMOGLYPHS = "ABCEËHKMOPTXY"
_CYRILLIC_HOMOGLYPHS = "АВСЕЁНКМОРТХУ"
# Decomposed (base letter plus combining mark) to precomposed forms of uppercase Russian letters.
_UNICODE_COMPOSITIONS = {"И\N{COMBINING BREVE}": "Й", "Е\N{COMBINING DIAERESIS}": "Ё"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: null count, exact distinct count, and integer range or max string length."""
    integer_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    string_columns = [name for name in df.columns if name not in integer_columns]

    # Unpivot all columns of a type into one narrow aggregation. A separate distinct count per
    # column would shuffle rows as wide as the table.
    def profile_as_type(
        columns: list[str], data_type: str, *extra_aggs: Column
    ) -> DataFrame:
        values = array(*(col(name).cast(data_type) for name in columns)).cast(
            f"array<{data_type}>"
        )
        value_counts = (
            df.select(posexplode(values).alias("position", "value"))
            .groupBy("position", "value")
            .agg(count("*").alias("rows"))
        )
        # Add a zero-count row for every column so that an empty table is profiled too.
        zero_counts = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
            "int(id) AS position", "NULL AS value", "0 AS rows"
        )
        return (
            value_counts.unionByName(zero_counts)
            .groupBy(lit(columns)[col("position")].alias("column_name"))
            .agg(
                F.sum(when(isnull("value"), col("rows"))).alias("null_count"),
                count("value").alias("distinct_count"),
                *extra_aggs,
            )
        )

    range_aggs = F.min("value").alias("min_value"), F.max("value").alias("max_value")
    max_length = F.max(length("value")).alias("max_length")
    return profile_as_type(integer_columns, "bigint", *range_aggs).unionByName(
        profile_as_type(string_columns, "string", max_length), allowMissingColumns=True
    )


def audit_rules(logs: DataFrame) -> DataFrame:
    """Count the rows that violate each data dictionary rule. Non-key columns are nullable."""
    counter_sum = sum(
        zero_if_null(counter).cast("bigint") for counter in EVENT_NAME_BY_COUNTER
    )
    semester_offset = 2 * col("kurs").cast("bigint") - col("num_sem")
    rules = {
        "bad_week": ~col("num_week").between(*YEAR_WEEK_RANGE),
        "negative_counter": least(*COUNTER_COLUMNS) < 0,
        "total_too_small": col("s_all") < counter_sum,
        "unknown_grade": ~is_grade(),
        "unknown_funding": ~col("name_osno").isin(list(FUNDING_LABELS)),
        "semester_mismatch": ~semester_offset.isin(0, 1),
    }
    return count_violations(logs, rules, key=LOG_KEY)


def audit_department_codes(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the lookup status, row count and course count of each department code in the log."""
    code_counts = logs.groupBy("depart").agg(
        count("*").alias("row_count"), count_distinct("courseid").alias("course_count")
    )
    status = (
        when(isnull("depart"), "missing")
        .when(isnull("depart_id"), "unreadable")
        .when(isnull("id"), "orphan")
        .otherwise("matched")
    )
    return with_department(with_depart_id(code_counts), departments, "left").select(
        "depart", "depart_id", status.alias("status"), "row_count", "course_count"
    )


def find_confusable_departments(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Find departments with visually confusable names and count the log rows of each.

    Reports grouped by name merge equal names but not those that differ only in case, whitespace,
    invisible characters, the encoding of й and ё, or Latin homoglyphs of Cyrillic
    letters. ``first_id`` is the smallest ID with the same normalized name.
    """
    visible_name = regexp_replace("department_name", r"\p{Cf}", "")
    trimmed_name = trim(regexp_replace(visible_name, r"(?U)\s+", " "))
    normalized_name = translate(
        upper(trimmed_name), _LATIN_HOMOGLYPHS, _CYRILLIC_HOMOGLYPHS
    )
    for decomposed, composed in _UNICODE_COMPOSITIONS.items():
        normalized_name = replace(normalized_name, lit(decomposed), lit(composed))
    normalized_departments = departments.withColumn("looks", normalized_name)
    name_groups = normalized_departments.groupBy("looks").agg(
        F.min("id").alias("first_id"), has_multiple_values("id").alias("shared")
    )
    log_counts = with_department_key(logs).groupBy("id").count()
    return (
        normalized_departments.join(name_groups.filter("shared"), "looks")
        .join(log_counts, "id", "left")
        .select(
            "id", "department_name", "first_id", zero_if_null("count").alias("log_rows")
        )
    )


def find_attribute_conflicts(logs: DataFrame) -> DataFrame:
    """Find conflicting attribute values within an enrolment, which make reports double-count it."""
    value_sets = (
        collect_set(col(name).cast("string")).alias(name) for name in ATTRIBUTE_COLUMNS
    )
    # Most weeks repeat the same attributes, so deduplicate first and drop the many enrolments left
    # with a single row. Each collected set holds exactly the values listed in its output row.
    return (
        filter_valid_enrolments(logs)
        .select(*ENROLMENT_KEY, *ATTRIBUTE_COLUMNS)
        .distinct()
        .groupBy(ENROLMENT_KEY)
        .agg(count("*").alias("states"), *value_sets)
        .filter(col("states") > 1)
        .unpivot(ENROLMENT_KEY, ATTRIBUTE_COLUMNS, "attribute", "values")
        .filter(size("values") > 1)
        .select(
            *ENROLMENT_KEY,
            "attribute",
            size("values").cast("bigint").alias("value_count"),
            array_join(sort_array("values"), " | ").alias("value_list"),
        )
    )


def audit_supplied_means(logs: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Find supplied means that differ from the recomputed running means by more than ``tolerance``."""
    valid_logs = filter_valid_weeks(logs)
    non_skewed, skewed = split_skewed_keys(
        with_numeric_means(valid_logs).select(
            *LOG_KEY, *COUNTER_COLUMNS, *MEAN_COLUMNS
        ),
        ENROLMENT_KEY,
    )
    # Non-skewed enrolments are shuffled once, for the window. Skewed ones are first deduplicated
    # to one row per week, and the expected values are then joined back to all of their rows.
    expected_means = _with_running_means(
        deduplicate_weekly_rows(skewed, *COUNTER_COLUMNS)
    )
    skewed_with_means = skew_aware_join(
        skewed.drop(*COUNTER_COLUMNS), expected_means, LOG_KEY
    )
    comparisons = (
        struct(
            lit(counter).alias("counter"),
            col(mean).alias("supplied"),
            col(counter).alias("expected"),
        )
        for counter, mean in MEAN_COLUMN_BY_COUNTER.items()
    )
    return (
        _with_running_means(non_skewed)
        .unionByName(skewed_with_means)
        .select(*LOG_KEY, inline(array(*comparisons)))
        .filter(F.abs(col("supplied") - col("expected")) > tolerance)
    )


def _with_running_means(logs: DataFrame) -> DataFrame:
    """Replace each counter with the running mean of its weekly maximum, per enrolment."""
    enrolment_window = Window.partitionBy(ENROLMENT_KEY).orderBy("num_week")
    week_window = enrolment_window.rangeBetween(Window.currentRow, Window.currentRow)
    cumulative_window = enrolment_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Keep the value only on each week's first row so that duplicates do not bias the mean.
    is_first_in_week = (
        ~lag("num_week").over(enrolment_window).eqNullSafe(col("num_week"))
    )
    weekly_maxima = logs.withColumns(
        {
            counter: when(is_first_in_week, F.max(counter).over(week_window))
            for counter in COUNTER_COLUMNS
        }
    )
    return weekly_maxima.withColumns(
        {counter: avg(counter).over(cumulative_window) for counter in COUNTER_COLUMNS}
    )


def find_week_gaps(logs: DataFrame) -> DataFrame:
    """Find ranges of missing weeks between each enrolment's first and last logged week."""
    missing_weeks = exclude_weeks(
        week_range_set(F.min("num_week"), F.max("num_week")), collect_week_set()
    )
    return (
        filter_valid_weeks(logs)
        .groupBy(ENROLMENT_KEY)
        .agg(missing_weeks.alias("absent"))
        .filter(col("absent") != 0)
        .select(*ENROLMENT_KEY, inline(consecutive_week_ranges(col("absent"))))
    )
