"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lead

from termlens.errors import ConvergenceError
from termlens.operators.components import connected_components
from termlens.operators.crowding import split_skewed_keys
from termlens.operators.distribution import exact_quantiles
from termlens.operators.joins import skew_aware_join
from termlens.operators.ordered import with_ordered_window_columns
from termlens.operators.overlap import overlapping_pairs, build_similarity_edges
from termlens.operators.rules import constraint_violations
from tests.support import assert_same_rows, rows_of


@pytest.mark.parametrize("chunk_width", [1, 7, 1000])
def test_chunked_window_matches_single_window_for_any_chunk_width(spark, chunk_width):
    rng = random.Random(chunk_width)
    positions = rng.sample(range(300), 150)
    rows = [
        (rng.choice("aab"), position, rng.choice([None, 1, 2]))
        for position in positions
    ]
    df = spark.createDataFrame(rows, "key string, position int, value int")
    value = col("value")
    window = Window.partitionBy("key").orderBy("position")
    chunked_df = with_ordered_window_columns(
        df,
        keys=["key"],
        chunk=floor(col("position") / chunk_width),
        order=["position"],
        previous={"before": value},
        following={"after": value},
        running={"total": col("position")},
    )
    expected_df = df.select(
        "*",
        lag(value).over(window),
        lead(value).over(window),
        F.sum("position").over(window),
    )
    assert_same_rows(rows_of(chunked_df), rows_of(expected_df))


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(2)
    values = [-(2**31), -1, 0, 0, 0, 3, 8, 2**31 - 1]
    groups = {size: rng.choices(values, k=size) for size in range(1, 30)}
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    probabilities = {"lowest": 0, "q1": 0.25, "median": 0.5, "highest": 1}
    result_df = exact_quantiles(
        spark.createDataFrame(rows, "key int, x int"), ["key"], "x", probabilities
    )
    expected = [
        (key, len(group), *np.quantile(group, list(probabilities.values())).tolist())
        for key, group in groups.items()
    ]
    assert_same_rows(rows_of(result_df), expected)


def test_splits_out_all_rows_of_skewed_keys_including_null(spark):
    regular_rows = [(key,) for key in range(1, 50)] * 3
    skewed_rows = [(0,), (None,)] * 2_000
    regular_df, skewed_df = split_skewed_keys(
        spark.createDataFrame(regular_rows + skewed_rows, "key int"), ["key"]
    )
    assert_same_rows(rows_of(regular_df), regular_rows)
    assert_same_rows(rows_of(skewed_df), skewed_rows)


@pytest.mark.parametrize(
    "how", ["inner", "left", "left_semi", "left_anti", "right", "full"]
)
def test_skew_aware_join_matches_plain_join_on_null_and_duplicate_keys(spark, how):
    left_df = spark.createDataFrame(
        [
            (5, "a", 1),
            (5, "a", 1),
            (None, "b", 1),
            (6, None, 1),
            (7, "a", None),
            (8, "c", 2),
        ],
        "`x.y` int, name string, key int",
    )
    right_df = spark.createDataFrame(
        [(1, 10, "a"), (1, None, "b"), (1, 30, None), (None, 40, "a"), (3, 50, "d")],
        "key int, total int, name string",
    )
    result_df = skew_aware_join(left_df, right_df, ["key", "name"], how)
    expected_df = left_df.join(right_df, ["key", "name"], how)
    assert result_df.dtypes == expected_df.dtypes
    assert_same_rows(rows_of(result_df), rows_of(expected_df))


def generate_memberships(seed: int) -> list[tuple]:
    """Generate (course, student) pairs for small programmes and three accounts in most courses."""
    rng = random.Random(seed)
    rows = [(None, 1), (1, None)]
    for student in range(60):
        programme = rng.randrange(0, 36, 4)
        rows += [
            (programme + rng.randrange(6), student) for _ in range(rng.randint(1, 4))
        ]
    return rows + [
        (course, account)
        for account in (-1, -2, -3)
        for course in rng.sample(range(50), 38)
    ]


def brute_force_overlaps(rows: list[tuple]) -> dict[tuple, tuple[int, int]]:
    members = defaultdict(set)
    for item, member in rows:
        if item is not None and member is not None:
            members[item].add(member)
    return {
        (a, b): (len(members[a] & members[b]), len(members[a] | members[b]))
        for a, b in itertools.combinations(sorted(members), 2)
        if members[a] & members[b]
    }


@pytest.mark.parametrize("block_size", [2, 5, 256])
def test_overlapping_pairs_are_independent_of_block_size(spark, block_size):
    rows = generate_memberships(block_size)
    df = spark.createDataFrame(rows, "course long, student long")
    overlaps = brute_force_overlaps(rows)
    expected = [
        (*pair, intersection, intersection / union)
        for pair, (intersection, union) in overlaps.items()
    ]
    assert_same_rows(
        rows_of(overlapping_pairs(df, "course", "student", block_size)), expected
    )


def brute_force_components(num_nodes: int, edges: list[tuple]) -> dict[int, set]:
    component_by_node = {node: {node} for node in range(num_nodes)}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


@pytest.mark.parametrize("block_size", [2, 5, 256])
@pytest.mark.parametrize(
    "threshold", [Fraction(n, 100) for n in (0, 30, 50, 60, 75, 100)]
)
def test_similarity_edges_preserve_components_with_high_degree_members(
    spark, threshold, block_size
):
    rows = generate_memberships(block_size)
    df = spark.createDataFrame(rows, "course long, student long")
    overlaps = brute_force_overlaps(rows)
    similar_pairs = [
        pair for pair, counts in overlaps.items() if Fraction(*counts) >= threshold
    ]
    edges = rows_of(
        build_similarity_edges(df, "course", "student", threshold, block_size)
    )
    assert brute_force_components(50, edges) == brute_force_components(
        50, similar_pairs
    )


def test_account_in_every_course_produces_fewer_edges_than_courses(spark):
    # Including the shared account, courses have 1 to 4 students. Only sizes 1-3 meet the threshold.
    rows = [(course, -1) for course in range(2000)]
    rows += [
        (course, 4 * course + offset)
        for course in range(2000)
        for offset in range(course % 4)
    ]
    df = spark.createDataFrame(rows, "course long, student long")
    edges = rows_of(build_similarity_edges(df, "course", "student", Fraction(3, 10)))
    assert len(edges) < 2000
    assert brute_force_components(2000, edges)[0] == {
        course for course in range(2000) if course % 4 < 3
    }


def make_shuffled_chain(length: int) -> list[tuple]:
    return list(itertools.pairwise(random.Random(3).sample(range(length), length)))


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(4, 4), (1, 2), (2, 1), (1, 2)],
        list(itertools.pairwise(range(200))),
        make_shuffled_chain(200),
        [(199, leaf) for leaf in range(150)],
        [tuple(random.Random(seed).sample(range(200), 2)) for seed in range(120)],
    ],
    ids=["none", "loops", "chain", "shuffled chain", "hub", "random"],
)
def test_connected_components_match_brute_force(spark, links):
    component_by_node = brute_force_components(200, links)
    edges_df = spark.createDataFrame(links, "a long, b long")
    result_df = connected_components(spark.range(200), "id", edges_df, max_steps=12)
    assert_same_rows(
        rows_of(result_df),
        [
            (n, min(component), len(component))
            for n, component in component_by_node.items()
        ],
    )


def test_connected_components_raises_when_not_converged(spark):
    edges_df = spark.createDataFrame(make_shuffled_chain(50), "a long, b long")
    with pytest.raises(ConvergenceError):
        connected_components(spark.range(50), "id", edges_df, max_steps=2)


def test_constraint_violations(spark):
    rows = [
        (1, "A"),
        (1, "B"),
        (1, "B"),
        (None, "C"),
        (None, "C"),
        (2, None),
        (3, "я" * 256),
    ]
    df = spark.createDataFrame(rows, "id long, department_name string")
    assert dict(rows_of(constraint_violations(df, ["id"], ["department_name"]))) == {
        "null_key": 2,
        "repeated_key": 2,
        "department_name_null": 1,
        "department_name_too_long": 1,
    }
