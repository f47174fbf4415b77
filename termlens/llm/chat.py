"""Build chat training examples by prefix-target expansion, using only Spark SQL.

Each assistant turn becomes an example: the preceding turns are its context, and only the reply text
contributes to the loss. Examples are split into parts with a bounded number of turns, so very long
conversations are distributed across many rows and tasks. Typical examples have a single part.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    get,
    isnull,
    last,
    least,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from termlens.operators.ordered import with_ordered_window_columns
from termlens.sources.workspace import materialize

ASSISTANT = "assistant"
_ESCAPE = "&#"
_MAX_BLOCK_NUMBER = 2**63 - 1
# Maximum parts per block that one task sorts and expands, even with many duplicate turn numbers.
_PARTS_PER_BLOCK = 16
_EXPLODE_BATCH_SIZE = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    If a role or text contains one of these control strings or a ``reserved`` string, its first
    character is escaped as a numeric character reference: ``</s>`` becomes ``&#60;/s>``. ``&#`` is
    escaped the same way, which makes escaping reversible. All other text is unchanged.
    """

    opening: str = "<s>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        controls = self._controls()
        first_chars = {control[:1] for control in controls}
        other_chars = {char for control in controls for char in control[1:]}
        if first_chars & (other_chars | {"", *"0123456789"}) or (
            first_chars | other_chars
        ) & set("&#;"):
            raise ValueError(
                "a control string must begin with a character that is no digit and stands nowhere "
                "else in one, and may not contain '&', '#' or ';'"
            )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        for plain, escaped in self._replacements():
            text = replace(text, lit(plain), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        for plain, escaped in reversed(self._replacements()):
            text = replace(text, lit(escaped), lit(plain))
        return text

    def header(self, role: Column) -> Column:
        """Render the header that precedes a turn's text."""
        return concat(lit(self.opening), self.escape(role), lit(self.separator))

    def render(self, role: Column, text: Column) -> Column:
        """Render a single turn."""
        return concat(self.header(role), self.escape(text), lit(self.closing))

    def parse(self, rendered_text: Column) -> Column:
        """Parse rendered text into an array of ``(role, text)`` structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            role = split_part(turn, lit(self.separator), lit(1))
            role = substr(role, lit(len(self.opening) + 1))
            text = split_part(turn, lit(self.separator), lit(2))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        closing_pattern = "".join(rf"\x{{{ord(char):x}}}" for char in self.closing)
        return transform(
            array_remove(split(rendered_text, closing_pattern), ""), parse_turn
        )

    def _controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def _replacements(self) -> list[tuple[str, str]]:
        return [
            (text, f"&#{ord(text[0])};{text[1:]}")
            for text in (_ESCAPE, *self._controls())
        ]


def expand_replies(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    turns_per_part: int = 64,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Each output row is one ``part`` of one ``example``, out of ``n_examples`` for its ``conv_id``.
    Both indexes are zero-based, and an example's parts are read in order. A part's ``text`` has at
    most ``turns_per_part`` turns. In the last part, ``[loss_start, loss_end)`` is the reply's span
    in code points; in other parts both are null. Turns after the last reply have no training target
    and are dropped, unless ``keep_unanswered`` adds the full conversation as an example with no
    loss span. ``block`` identifies the range of turn numbers that a part was built from, out of the
    conversation's ``n_blocks``.

    Null roles and texts are treated as empty strings, and text is never truncated. Null turn
    numbers sort last, with ties broken by role and text; duplicate rows count as separate turns.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    yields empty output.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs room for a turn")
    filled_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        "turn",
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    keyed_df = _renumber_oversized_blocks(filled_df, turns_per_part).withColumn(
        "block", _block_key(turns_per_part)
    )
    # Force a shuffle hash join. Broadcasting the parts would expand an entire conversation in the
    # single task that holds its block offsets.
    offsets_df = _compute_block_offsets(keyed_df, keep_unanswered, turns_per_part).hint(
        "shuffle_hash"
    )
    parts_df = _render_parts(keyed_df, template, turns_per_part).join(
        offsets_df, "block"
    )
    parts_df = parts_df.withColumns(
        {
            "part": col("parts_before_block") + col("part"),
            "first_example": col("replies_before_block") + col("replies_before"),
            "whole": array_join("rendered", ""),
        }
    )

    # Truncate a part after the target reply if it contains it; later examples use the full part.
    reply_index = get("replies", (col("example") - col("first_example")).cast("int"))
    text = coalesce(array_join(F.slice("rendered", 1, reply_index + 1), ""), "whole")
    examples_df = _explode_examples(parts_df).withColumns(
        {"text": text, "last": get("rendered", reply_index)}
    )

    text_length = when(col("last").isNotNull(), length("text").cast("long"))
    loss_start = text_length - length("last") + length(template.header(lit(ASSISTANT)))
    loss_end = text_length - len(template.closing)
    return examples_df.select(
        "block.conv_id",
        "example",
        "n_examples",
        "part",
        "text",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "block",
        "n_blocks",
    )


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from its examples and hash it for comparison with the source.

    ``n_turns`` and ``turns_sha256`` cover the last example, with each turn serialized as role,
    newline, text, newline. ``loss_chars`` and ``loss_sha256`` cover the loss spans of all examples,
    unescaped and in order. ``formatted_chars`` is the total length of all examples.

    A single-block conversation is hashed in the task that expanded it, so its text is not shuffled
    again. SHA-256 digests cannot be merged, so a multi-block conversation is collected into one row.
    """
    loss_text = col("text").substr(
        (col("loss_start") + 1).cast("int"),
        (col("loss_end") - col("loss_start")).cast("int"),
    )
    is_last_example = col("example") == col("n_examples") - 1
    parsed_df = examples_df.withColumns(
        {
            "loss": template.unescape(loss_text),
            "turns": when(is_last_example, template.parse(col("text"))),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    part_stats_df = parsed_df.select(
        *("block", "n_blocks", "example", "part", "loss"),
        array_join(lines, "").alias("lines"),
        array_size("turns").alias("n_turns"),
        length("text").alias("formatted_chars"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    is_single_block = col("n_blocks") == 1

    blocks_df = part_stats_df.groupBy("block", "n_blocks").agg(
        *sum_exprs,
        _concat_ordered("lines", "part"),
        _concat_ordered("loss", "example"),
        F.sum(length("loss")).alias("loss_chars"),
        count("loss").alias("n_replies"),
    )
    conversations = _with_digests(blocks_df, is_single_block).groupBy(
        "block.conv_id", "n_blocks"
    )
    conversations = conversations.agg(
        *sum_exprs,
        _concat_ordered("lines", "block.number"),
        _concat_ordered("loss", "block.number"),
        coalesce(F.sum("loss_chars"), lit(0)).alias("loss_chars"),
        F.sum("n_replies").alias("n_replies"),
    )
    return _with_digests(conversations, ~is_single_block).select(
        "conv_id",
        "n_turns",
        col("lines").alias("turns_sha256"),
        "loss_chars",
        col("loss").alias("loss_sha256"),
        "formatted_chars",
        "n_replies",
    )


def _concat_ordered(text_col: str, order_col: str) -> Column:
    """Concatenate a group's non-null ``text_col`` values, ordered by ``order_col``."""
    entries = collect_list(when(col(text_col).isNotNull(), struct(order_col, text_col)))
    return array_join(sort_array(entries)[text_col], "").alias(text_col)


def _with_digests(df: DataFrame, condition: Column) -> DataFrame:
    """Replace ``lines`` and ``loss`` with their SHA-256 digests in rows matching ``condition``."""
    text_cols = {name: col(name) for name in ("lines", "loss")}
    return df.withColumns(
        {
            name: when(condition, sha2(text, 256)).otherwise(text)
            for name, text in text_cols.items()
        }
    )


def _block_key(turns_per_part: int) -> Column:
    block_number = coalesce(floor(col("turn") / turns_per_part), lit(_MAX_BLOCK_NUMBER))
    return struct("conversation.conv_id", block_number.alias("number"))


def _renumber_oversized_blocks(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Renumber conversations in which duplicate or null turn numbers cause an oversized block.

    Turn order is preserved. Numbering is computed per range partition, and even identical rows are
    distributed across partitions.
    """
    block_counts_df = turns_df.groupBy(
        "conversation", _block_key(turns_per_part)
    ).count()
    oversized_df = block_counts_df.filter(
        col("count") > _PARTS_PER_BLOCK * turns_per_part
    )
    skewed_keys_df = materialize(oversized_df.select("conversation").distinct())
    if skewed_keys_df.isEmpty():
        return turns_df

    # Materialize before the next shuffle, because a retried task may generate different serial ids.
    sort_key_exprs = {
        "is_unnumbered": isnull("turn"),
        "serial": monotonically_increasing_id(),
    }
    skewed_turns_df = materialize(
        turns_df.join(skewed_keys_df, "conversation", "left_semi").withColumns(
            sort_key_exprs
        )
    )
    order_cols = ["is_unnumbered", "turn", "role", "text", "serial"]
    partitioned_df = skewed_turns_df.repartitionByRange("conversation", *order_cols)
    partitioned_df = materialize(
        partitioned_df.withColumn("range", spark_partition_id())
    )
    ranked_df = with_ordered_window_columns(
        partitioned_df,
        ["conversation"],
        col("range"),
        order_cols,
        running={"place": lit(1)},
    )
    renumbered_df = ranked_df.withColumn("turn", col("place") - 1).select(
        turns_df.columns
    )
    return turns_df.join(skewed_keys_df, "conversation", "left_anti").unionByName(
        renumbered_df
    )


def _explode_examples(parts_df: DataFrame) -> DataFrame:
    """Explode each part into one row per ``example``, starting from its ``first_example``.

    Whole-stage codegen buffers all rows of an explode in memory, so examples are exploded in small
    batches. The batches are built with a lambda, which Spark excludes from codegen, so they are
    consumed one at a time.
    """
    last_example = col("n_examples") - 1

    def build_batch_range(start: Column) -> Column:
        end = least(start + _EXPLODE_BATCH_SIZE - 1, last_example)
        return struct(start.alias("start"), end.alias("end"))

    batch_ranges = transform(
        sequence("first_example", last_example, lit(_EXPLODE_BATCH_SIZE)),
        build_batch_range,
    )
    batched_df = parts_df.filter(col("first_example") <= last_example).withColumn(
        "run", explode(batch_ranges)
    )
    return batched_df.withColumn("example", explode(sequence("run.start", "run.end")))


def _repartition_by_block(keyed_df: DataFrame) -> DataFrame:
    """Repartition by block without AQE coalescing: small inputs may expand into many examples."""
    conf = keyed_df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return keyed_df.repartition(
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions")), "block"
    )


def _render_parts(
    keyed_df: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Build each part's ordered ``rendered`` turns and the indexes of its ``replies``.

    Each block yields one part, unless it contains duplicate turn numbers.
    """
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    numbered_df = _repartition_by_block(keyed_df).withColumns(
        {
            "part": floor((row_number().over(block_window) - 1) / turns_per_part),
            "replies_before": count_if(col("role") == ASSISTANT).over(preceding_window),
        }
    )
    parts_df = numbered_df.groupBy("block", "part").agg(
        F.min("replies_before").alias("replies_before"),
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"),
    )
    rendered_turns = transform(
        "turns", lambda turn: template.render(turn.role, turn.text)
    )
    reply_indexes = transform(
        "turns", lambda turn, index: when(turn.role == ASSISTANT, index)
    )
    return parts_df.withColumns(
        {"rendered": rendered_turns, "replies": array_compact(reply_indexes)}
    )


def _compute_block_offsets(
    keyed_df: DataFrame, keep_unanswered: bool, turns_per_part: int
) -> DataFrame:
    """Compute each block's part and example offsets in its conversation, without reading text."""
    blocks_df = keyed_df.groupBy("block").agg(
        ceil(count("*") / turns_per_part).alias("n_parts"),
        count_if(col("role") == ASSISTANT).alias("n_replies"),
        (F.max(struct("turn", "role"))["role"] != ASSISTANT).alias("is_unanswered"),
    )
    running_window = Window.partitionBy("conv_id").orderBy("number")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_unanswered_example = last("is_unanswered").over(full_window) & lit(
        keep_unanswered
    )
    return blocks_df.select("*", "block.*").select(
        "block",
        count("*").over(full_window).alias("n_blocks"),
        (F.sum("n_parts").over(running_window) - col("n_parts")).alias(
            "parts_before_block"
        ),
        (F.sum("n_replies").over(running_window) - col("n_replies")).alias(
            "replies_before_block"
        ),
        (
            F.sum("n_replies").over(full_window) + has_unanswered_example.cast("long")
        ).alias("n_examples"),
    )
