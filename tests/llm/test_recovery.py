"""Test that corpus jobs recover from executor loss and run on executors without this library."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from termlens.llm import (
    hamming_trie,
    language,
    licenses,
    multiprobe,
    pieces,
    pivot_search,
    queries,
)
from termlens.llm.unigram import load_vocabulary
from tests.support import assert_same_rows, rows_of
from tests.test_lost_executors import losing_shuffle_output


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_groups, queries.source_mix, queries.top_quantized_products],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, typical_data, query):
    expected = rows_of(query(spark, typical_data))
    with losing_shuffle_output(spark, times=6, pause=0.5):
        actual = rows_of(query(spark, typical_data))
    assert_same_rows(actual, expected)


def test_task_code_unpickles_without_library_installed():
    text_tasks = [
        hamming_trie.link_batches,
        language._predict,
        licenses._scan,
        pieces.encode_texts,
    ]
    payload = [
        *text_tasks,
        multiprobe._search_page,
        pivot_search._search_page,
        load_vocabulary(),
    ]
    script = "import pickle, sys; sys.modules['termlens'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(payload), check=True
    )
