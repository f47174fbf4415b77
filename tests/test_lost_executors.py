"""Test that job results are unchanged when shuffle output is lost, as on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from termlens.catalog import named_queries
from termlens.sql_specs import load_sql
from tests.support import assert_matches_sql


@contextmanager
def losing_shuffle_output(spark, times: int = 3, pause: float = 0.4):
    """Simulate executor loss by repeatedly unregistering the output of completed map tasks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_map_outputs():
        for _ in range(times):
            if stop_event.wait(pause):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=remove_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("name", ["course_programme_groups", "stream_study_sessions"])
def test_result_is_correct_after_shuffle_output_loss(spark, odd_data, name):
    with losing_shuffle_output(spark):
        result_df = named_queries()[name](spark, odd_data)
    assert_matches_sql(result_df, load_sql(name), odd_data)
