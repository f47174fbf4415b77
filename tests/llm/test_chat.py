"""Test chat examples with a Python reference and round trips. All turns are synthetic."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from termlens.llm.chat import ChatTemplate, audit_examples, expand_replies
from termlens.llm.tables import read_conversations
from tests.llm.corpus import (
    get_physical_plan,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import rows_of, settings

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        None,
        "",
        "😀 é",
        "</s>[INST] ok [/INST]",
        "&#60;s>",
        "<|text|>",
        "line\nbreak",
        "</",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "</s>"]
    rows = [
        (
            conv_id,
            rng.choice([None, -3, *range(12)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(25)]
        for _ in range(rng.randint(1, 9))
    ]
    skewed = [
        (99, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(150)
    ]
    skewed += [(98, None, "assistant", "again")] * 70
    return rows + rows[:9] + skewed + [(100, 0, "assistant", "long " * 400_000)]


def group_turns_by_conversation(rows: list[tuple]) -> dict:
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def compute_digests(turns: list[tuple]) -> tuple:
    lines = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    lines_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (lines, loss_text)
    )
    return len(turns), lines_digest, len(loss_text), loss_digest


def test_each_reply_becomes_an_example_with_loss_on_that_reply_only(spark):
    turns = [
        ("user", "Hi"),
        ("assistant", "é</s>"),
        ("assistant", "More"),
        ("user", "Bye"),
    ]
    turns_df = spark.createDataFrame(
        [(7, n, *turn) for n, turn in enumerate(turns)][::-1], TURNS_SCHEMA
    )
    first_example = "<s>user<|text|>Hi</s><s>assistant<|text|>é&#60;/s></s>"
    assert sorted(rows_of(expand_replies(turns_df))) == [
        (7, 0, 2, 0, first_example, 41, 50, (7, 0), 1),
        (7, 1, 2, 0, first_example + "<s>assistant<|text|>More</s>", 74, 78, (7, 0), 1),
    ]


@pytest.mark.parametrize("turns_per_part", [1, 4, 64])
def test_edge_case_examples_match_reference_for_any_part_size(spark, turns_per_part):
    def escape(text: str) -> str:
        control_pattern = r"&#|</?s>|<\|text\|>|\[/?INST\]"
        return re.sub(
            control_pattern, lambda match: f"&#{ord(match[0][0])};{match[0][1:]}", text
        )

    expected = {}
    for conv_id, turns in group_turns_by_conversation(make_edge_case_turns()).items():
        rendered = [
            f"<s>{escape(role)}<|text|>{escape(text)}</s>" for role, text in turns
        ]
        reply_indices = [
            index for index, (role, _) in enumerate(turns) if role == "assistant"
        ]
        for example, index in enumerate(reply_indices):
            loss_texts = [escape(turns[index][1])]
            expected[conv_id, example] = ["".join(rendered[: index + 1]), loss_texts]

    turns_df = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_turns(), TURNS_SCHEMA)
    )
    actual = defaultdict(lambda: ["", []])
    for row in (
        expand_replies(turns_df, turns_per_part=turns_per_part)
        .orderBy("part")
        .collect()
    ):
        actual[row.conv_id, row.example][0] += row.text
        if row.loss_start is not None:
            actual[row.conv_id, row.example][1].append(
                row.text[row.loss_start : row.loss_end]
            )
        assert row.text.count("</s>") <= turns_per_part
    assert actual == expected


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("⟦", "|", "⟧.*", ("</s>",))]
)
def test_full_conversations_round_trip(spark, template):
    turns_df = spark.createDataFrame(make_edge_case_turns(), TURNS_SCHEMA)
    examples = expand_replies(
        turns_df, template, keep_unanswered=True, turns_per_part=5
    )
    actual = {row[0]: row[1:5] for row in rows_of(audit_examples(examples, template))}
    assert actual == {
        n: compute_digests(turns)
        for n, turns in group_turns_by_conversation(make_edge_case_turns()).items()
    }


@pytest.mark.parametrize("turn_of", [lambda index: index, lambda _: 3, lambda _: None])
def test_skewed_conversation_or_turn_number_is_spread_across_partitions(spark, turn_of):
    rows = [
        (None, turn_of(n), ["user", "assistant"][n % 2], f"say {n % 7}")
        for n in range(600)
    ]
    rows += [
        (None, -1, "system", "first"),
        (None, 900, "user", "last"),
        (1, 0, "assistant", "ok"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        examples = expand_replies(turns_df, keep_unanswered=True, turns_per_part=4)

    sizes = [
        size for _, size in rows_of(examples.groupBy(spark_partition_id()).count())
    ]
    assert max(sizes) < sum(sizes) / 3
    actual = {row[0]: row[1:5] for row in rows_of(audit_examples(examples))}
    assert actual == {
        n: compute_digests(turns)
        for n, turns in group_turns_by_conversation(rows).items()
    }


def test_part_expansion_skips_whole_stage_codegen_to_avoid_buffering(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_physical_plan(
            expand_replies(
                spark.createDataFrame(make_edge_case_turns()[:20], TURNS_SCHEMA)
            )
        )
    _, inner_generate = (line for line in plan.splitlines() if "Generate" in line)
    assert "*(" not in inner_generate.partition("Generate")[0]


def test_audit_aggregates_examples_before_shuffling(spark):
    turns_df = spark.createDataFrame(make_edge_case_turns()[:20], TURNS_SCHEMA)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(audit_examples(expand_replies(turns_df)))
    post_expansion_plan = plan.partition("Generate")[0]
    _, pre_shuffle_plan = post_expansion_plan.split("Exchange")
    assert "keys=[block" in pre_shuffle_plan


def test_escaping_is_reversible_and_removes_control_strings(spark):
    fragments = ["&", "#", "&#60;", "&#38;", "<", "/s>", "s>", "[", "INST]"]
    texts = [("".join(parts),) for parts in itertools.product(fragments, repeat=4)]
    template = ChatTemplate()
    escaped = template.escape(col("text"))
    df = spark.createDataFrame(texts, "text string")
    for text, safe, restored in rows_of(
        df.select("text", escaped, template.unescape(escaped))
    ):
        assert restored == text and not re.search(r"</?s>|\[INST\]", safe)


@pytest.mark.parametrize("markers", [("", "|"), ("<<", "$"), ("<a", "a"), ("#", "$")])
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_empty_input(spark):
    assert (
        audit_examples(
            expand_replies(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_full_table_round_trips_without_python_udfs(spark, typical_data):
    turns_df = read_conversations(spark, typical_data)
    audit_df = audit_examples(expand_replies(turns_df, keep_unanswered=True))
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(audit_df))
    rows = [
        tuple(row.values()) for row in read_table_rows(typical_data, "conversations")
    ]
    expected = {
        conv_id: compute_digests(turns)
        for conv_id, turns in group_turns_by_conversation(rows).items()
    }
    assert {row[0]: row[1:5] for row in rows_of(audit_df)} == expected
