"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termlens.catalog import named_queries
from termlens.operators.joins import skew_aware_join
from termlens.quality.log_audits import audit_supplied_means
from termlens.reports import activity, cohorts, extracts, queries, students, term
from termlens.schema import COUNTER_COLUMNS, MEAN_COLUMNS
from tests.support import make_df, settings

READ_ONLY_QUERIES = {
    name: query
    for name, query in named_queries().items()
    if query.__module__.split(".")[1] in ("reports", "quality")
}
# Simulate large tables by disabling automatic broadcasts and lowering partition size thresholds.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_cross_join_python_udf_or_unpartitioned_window(spark, odd_data, name):
    plan = get_physical_plan(READ_ONLY_QUERIES[name](spark, odd_data))
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*SinglePartition", plan)


@pytest.mark.parametrize(
    ("query", "columns", "shuffles"),
    [
        (
            queries.enriched_user_logs,
            {"courseid", "userid", "depart", "id", "department_name"},
            0,
        ),
        (queries.most_active_student, {"userid", "s_all"}, 1),
        (queries.shared_course_count, {"courseid", "depart"}, 2),
        (queries.inactivity_streaks, {"courseid", "userid", "num_week", "s_all"}, 1),
        (
            queries.weekly_rollup,
            {"event_id", "courseid", "userid", "event_name", "occurred_at"},
            2,
        ),
    ],
)
def test_column_pruning_and_shuffle_count(spark, odd_data, query, columns, shuffles):
    plan = get_physical_plan(query(spark, odd_data))
    scanned_columns = ",".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    assert set(re.findall(r"(\w+)#", scanned_columns)) == columns
    assert len(re.findall(r"- Exchange ", plan)) == shuffles


def test_filters_are_pushed_down_to_scan(spark, odd_data):
    assert "EqualTo(namer_level,5)" in get_physical_plan(
        queries.top_department_excellent(spark, odd_data)
    )
    assert "In(namer_level" in get_physical_plan(
        queries.grade_distribution(spark, odd_data)
    )


def test_log_preview_uses_collect_limit(spark, odd_data):
    assert "CollectLimit 10" in get_physical_plan(extracts.log_preview(spark, odd_data))


def test_top_n_queries_apply_limit_before_shuffle(spark, odd_data):
    for query in (queries.most_active_student, extracts.enriched_preview):
        assert "TakeOrderedAndProject" in get_physical_plan(query(spark, odd_data))
    plan = get_physical_plan(queries.top_students_per_department(spark, odd_data))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_departments_are_broadcast_only_below_threshold(spark, odd_data):
    assert "BroadcastHashJoin" in get_physical_plan(
        queries.enriched_user_logs(spark, odd_data)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 10}):
        assert "Broadcast" not in get_physical_plan(
            queries.enriched_user_logs(spark, odd_data)
        )


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (queries.activity_rank_in_course, 1),
        (queries.activity_outliers, 1),
        (queries.course_activity_funnel, len(activity.FUNNEL_STAGE_EVENTS)),
        (queries.grade_history, 1),
    ],
)
def test_reused_results_are_computed_once(spark, odd_data, query, scans):
    assert get_final_plan(query(spark, odd_data)).count("FileScan") == scans


def test_outlier_join_does_not_shuffle_helper_columns(spark, odd_data, capsys):
    with settings(spark, LARGE_SCALE_CONFIG):
        queries.activity_outliers(spark, odd_data).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    shuffled = [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
    assert {"courseid", "userid", "num_week", "s_all"} in shuffled
    assert (
        max(
            len(columns)
            for columns in shuffled
            if "userid" in columns or "q1" in columns
        )
        == 4
    )


@pytest.fixture
def crowded(spark):
    """Skewed rows: a third belong to one enrolment, and another third share its course and week."""
    return spark.range(120_000, numPartitions=16).selectExpr(
        "IF(id % 3 < 2, 0, id % 997) AS courseid",
        "IF(id % 3 = 0, 0, id) AS userid",
        "int(IF(id % 3 < 2, 6, id % 20)) AS num_week",
        "int(IF(id % 3 = 1, 0, xxhash64(id) % 1000000)) AS s_all",
        "'4' AS namer_level",
        "string(IF(id % 3 < 2, 1, id % 500)) AS depart",
        "timestampadd(SECOND, id * 7, TIMESTAMP_NTZ '2026-03-02') AS occurred_at",
        "IF(id % 5 = 0, 'course_viewed', 'a_course_module_viewed') AS event_name",
    )


@pytest.mark.parametrize(
    "report",
    [
        students.activity_rank,
        students.activity_outliers,
        cohorts.weekly_activity_by_grade,
        activity.course_funnel,
    ],
)
def test_reports_split_skewed_partitions(spark, crowded, report):
    with settings(spark, LARGE_SCALE_CONFIG):
        assert "skew=true" in get_final_plan(report(crowded))


def test_mean_audit_shuffles_unskewed_enrolments_once(spark, odd_data):
    with settings(spark, LARGE_SCALE_CONFIG):
        plan = get_final_plan(
            READ_ONLY_QUERIES["supplied_average_audit"](spark, odd_data)
        )
    assert plan.count("Exchange hashpartitioning(courseid") == 1


def test_mean_audit_splits_skewed_enrolment_partition(spark, crowded):
    counters = dict.fromkeys(COUNTER_COLUMNS, col("s_all"))
    means = dict.fromkeys(MEAN_COLUMNS, lit("")) | {
        "s_all_avg": col("s_all").cast("string")
    }
    with settings(spark, LARGE_SCALE_CONFIG):
        result = audit_supplied_means(crowded.withColumns(counters | means))
        result.collect()
        assert "skew=true" in get_physical_plan(result)


def test_enrich_logs_splits_skewed_department_partition(spark, crowded):
    departments = make_df(spark, "departments", [{"id": 1, "department_name": "A"}])
    with settings(spark, LARGE_SCALE_CONFIG):
        assert "skew=true" in get_final_plan(term.enrich_logs(crowded, departments))


def test_join_to_aggregate_needs_skew_aware_join_to_split_partitions(spark, crowded):
    summary = crowded.groupBy("courseid").agg(F.max("s_all").alias("most"))
    with settings(spark, LARGE_SCALE_CONFIG):
        assert "skew=true" not in get_final_plan(crowded.join(summary, "courseid"))
        assert "skew=true" in get_final_plan(
            skew_aware_join(crowded, summary, ["courseid"])
        )
