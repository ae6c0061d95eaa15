"""Format conversations as prefix-target training examples using only native column expressions.

Each turn is rendered as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Roles and texts are escaped by
doubling backslashes and inserting a backslash after the first character of each control string. This prevents a text
from terminating its turn or injecting another, and makes the format round-trip losslessly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from emberline.session import get_shuffle_partitions

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
# This template's delimiters, plus strings that common tokenizers treat as control tokens.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    escaped = replace(text, lit("\\"), lit("\\\\"))
    for token in CONTROL_STRINGS:
        escaped = replace(escaped, lit(token), lit(f"{token[0]}\\{token[1:]}"))
    return escaped


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of (``role``, ``text``) structs, one per turn."""

    def parse_turn(block: Column) -> Column:
        parts = split(
            substring(block, len(ROLE_OPEN) + 1, length(block)), rf"\Q{ROLE_CLOSE}\E", 2
        )
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(text, rf"\Q{TURN_END}\E"), ""), parse_turn)


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def build_prefix_target_examples(
    turns: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    replies_per_task: int = 32,
) -> DataFrame:
    """Build one training example per reply, using all preceding turns as the prefix.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``n_turns``, ``text``,
    and the loss mask as the code point range [``loss_start``, ``loss_end``), which covers exactly the reply text.
    ``is_whole`` flags examples that contain the entire conversation. With ``keep_unanswered``, a conversation that
    does not end in a reply also yields such an example, with ``is_trainable`` false and an empty mask.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form a single conversation. A conversation must
    fit in one row, as must its last example. Output size is quadratic in conversation length, so long conversations
    are split across tasks in chunks of ``replies_per_task`` replies.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    sorted_turns = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", role, text))
    )
    conversations = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))

    def render_turn(turn: Column) -> Column:
        header = concat(lit(ROLE_OPEN), escape(turn["role"]), lit(ROLE_CLOSE))
        return concat(header, escape(turn["text"]), lit(TURN_END))

    def get_example_end(turn: Column, index: Column) -> Column:
        keep_last_turn = lit(keep_unanswered) & (index == size("turns") - 1)
        reply_chars = when(turn["role"] == target_role, length(escape(turn["text"])))
        example = struct((index + 1).alias("n_turns"), reply_chars.alias("reply_chars"))
        return when((turn["role"] == target_role) | keep_last_turn, example)

    def render_conversations(condition: Column) -> DataFrame:
        blocks = transform("turns", render_turn)
        ends = array_compact(transform("turns", get_example_end))
        return conversations.filter(condition).select(
            "conv_id", blocks.alias("blocks"), ends.alias("ends")
        )

    is_long = size("turns") > replies_per_task
    chunk_start = explode(
        sequence(lit(0), greatest(size("ends") - 1, lit(0)), lit(replies_per_task))
    )
    chunks = render_conversations(is_long).withColumn("first", chunk_start)
    chunks = chunks.withColumn(
        "ends", F.slice("ends", col("first") + 1, replies_per_task)
    )
    chunks = chunks.repartition(
        get_shuffle_partitions(turns.sparkSession), "conv_id", "first"
    ).drop("first")

    examples = (
        render_conversations(~is_long)
        .union(chunks)
        .select("conv_id", "blocks", inline("ends"))
    )
    examples = examples.withColumn(
        "text", array_join(F.slice("blocks", 1, col("n_turns")), "")
    )
    loss_end = length("text") - len(TURN_END)
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        (loss_end - coalesce("reply_chars", lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
        col("reply_chars").isNotNull().alias("is_trainable"),
        (col("n_turns") == size("blocks")).alias("is_whole"),
    )
