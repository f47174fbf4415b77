"""Report entry points. Each takes a SparkSession and a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from termlens.functions.codes import EXCELLENT, FAIL
from termlens.operators.events import weekly_counters
from termlens.reports import (
    activity,
    cohorts,
    courses,
    departments,
    register,
    students,
    term,
)
from termlens.sources.tables import (
    read_events,
    read_logs,
    read_logs_and_departments,
    read_table,
)
from termlens.sources.workspace import checkpoint

log = logging.getLogger(__name__)


def enriched_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of log rows enriched with department names."""
    return term.publish_enriched_view(*read_logs_and_departments(spark, data_dir))


def average_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the source weekly average and log the number of unparseable values."""
    result = checkpoint(term.average_activity(read_logs(spark, data_dir)))
    unparseable_count = result.first()["unreadable_values"]
    level = logging.WARNING if unparseable_count else logging.INFO
    log.log(level, "%d unreadable values of s_all_avg were left out", unparseable_count)
    return result.select("average_activity")


def department_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the departments that have courses on the portal."""
    return term.count_departments(read_logs(spark, data_dir))


def departments_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct department codes per course."""
    return term.count_departments_per_course(read_logs(spark, data_dir))


def courses_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courses per department, sorted by count descending."""
    return term.courses_per_department(*read_logs_and_departments(spark, data_dir))


def shared_course_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the courses that belong to more than one department."""
    return term.count_shared_courses(read_logs(spark, data_dir))


def shared_course_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the departments that co-teach each shared course."""
    return term.get_shared_course_departments(
        *read_logs_and_departments(spark, data_dir)
    )


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct students per grade."""
    return term.grade_distribution(read_logs(spark, data_dir))


def most_active_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student with the most events in the term."""
    return term.get_most_active_students(read_logs(spark, data_dir))


def weekly_average_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean events per log row for each week."""
    return term.weekly_average_events(read_logs(spark, data_dir))


def top_department_excellent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department with the most students graded excellent."""
    return term.get_top_departments_by_grade(
        *read_logs_and_departments(spark, data_dir), EXCELLENT
    )


def top_department_failing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department with the most failing students."""
    return term.get_top_departments_by_grade(
        *read_logs_and_departments(spark, data_dir), FAIL
    )


def peak_week_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare state-funded and fee-paying students' activity in the term's peak week."""
    return term.peak_week_by_funding(read_logs(spark, data_dir))


def most_shared_course_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean grade of the course with the most departments."""
    return term.most_shared_course_grade(read_logs(spark, data_dir))


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize courses, students, activity and grades in one row per department."""
    return departments.build_scorecard(*read_logs_and_departments(spark, data_dir))


def top_students_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active students in each department."""
    return departments.get_top_students(*read_logs_and_departments(spark, data_dir))


def department_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly activity, week-over-week change and a running total per department."""
    return departments.compute_weekly_trend(*read_logs_and_departments(spark, data_dir))


def activity_grade_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each activity counter and the grade, per department."""
    return departments.compute_activity_grade_correlation(
        *read_logs_and_departments(spark, data_dir)
    )


def department_coteaching_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the course overlap for each pair of co-teaching departments."""
    return departments.find_coteaching_pairs(
        *read_logs_and_departments(spark, data_dir)
    )


def coteaching_department_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of departments connected by shared courses."""
    return departments.find_coteaching_groups(
        *read_logs_and_departments(spark, data_dir)
    )


def course_grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean grade, median grade and failure rate per course."""
    return courses.summarize_grades(read_logs(spark, data_dir))


def course_peak_week_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare state-funded and fee-paying students' activity in each course's peak week."""
    return courses.peak_week_by_funding(read_logs(spark, data_dir))


def course_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and retained students per course and week."""
    return courses.compute_weekly_retention(read_logs(spark, data_dir))


def course_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the student overlap between course pairs, for timetabling and exam scheduling."""
    return courses.compute_course_overlaps(read_logs(spark, data_dir))


def course_programme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer study programmes from courses with high student overlap."""
    return courses.find_programme_groups(read_logs(spark, data_dir))


def student_semester_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize course load, activity, mean grade and academic standing in one row per student."""
    return students.summarize_semester(read_logs(spark, data_dir))


def activity_rank_in_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students by activity within each course."""
    return students.activity_rank(read_logs(spark, data_dir))


def activity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks in which a student's activity is a high outlier within the course."""
    return students.activity_outliers(read_logs(spark, data_dir))


def inactivity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive inactive weeks per enrolment."""
    return students.find_inactivity_streaks(read_logs(spark, data_dir))


def cohort_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate students and activity by funding, mode, level and year, with all subtotals."""
    return cohorts.compute_activity_totals(read_logs(spark, data_dir))


def weekly_activity_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly student activity by final grade."""
    return cohorts.weekly_activity_by_grade(read_logs(spark, data_dir))


def pre_exam_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity in the weeks before the assessment, by funding."""
    return cohorts.compute_pre_exam_activity(read_logs(spark, data_dir))


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate portal events into the five weekly counters per course and student."""
    return weekly_counters(read_events(spark, data_dir))


def running_weekly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running means of the five weekly counters from portal events."""
    return activity.compute_running_means(weekly_counters(read_events(spark, data_dir)))


def time_on_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time spent per student, course and week."""
    return activity.estimate_time_on_course(read_events(spark, data_dir))


def course_activity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students at each funnel stage: course, module, quiz and submission."""
    return activity.course_funnel(read_events(spark, data_dir))


def grade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each enrolment's grade and funding validity periods from the registrar's change log."""
    return register.build_grade_history(
        read_table(spark, data_dir, "enrolment_records")
    )


def daily_grade_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily enrolment counts per grade over the exam period."""
    return register.compute_daily_grade_distribution(
        read_table(spark, data_dir, "enrolment_records")
    )
