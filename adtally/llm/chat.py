"""Deduplicate cumulative snapshots of logged conversations and render them as training text.

Chat services often log the full history with every request, so one conversation appears many times, each snapshot a
prefix of the next. Training on all of them would overweight the early turns. Each turn is assigned a rolling hash
of the conversation up to that turn. A conversation whose final hash occurs inside another is a snapshot of that
conversation and is removed with an anti join.

The input has one row per turn: `conv_id`, `turn`, `role`, `text`. Other columns are ignored, and empty input returns
no rows. Null text is treated as empty, a null role becomes `unknown`, and rows with a null `conv_id` form one
conversation. Rows that are identical after this normalisation are deduplicated. Turns are ordered by `turn`, nulls
last; its values need not be consecutive and are ignored when comparing conversations. Distinct rows with the same
`turn` are all kept, ordered by content hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.tables import text_or_empty
from adtally.operators.ordered import (
    next_value,
    nulls_last,
    ordered_window,
    row_number,
    running_sum,
)
from adtally.operators.skew import repartition_by_keys, join_dimension
from adtally.sources.scratch import pin

UNKNOWN_ROLE = "unknown"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 512

_TURN_ORDER = (nulls_last("turn"), "content")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as `opener`, role, `separator`, text, `closer`, `separator`. Defaults to ChatML."""

    opener: str = "<|im_start|>"
    closer: str = "<|im_end|>"
    separator: str = "\n"

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.opener), self._defused(role), F.lit(self.separator))

    def body(self, text: Column) -> Column:
        return F.concat(self._defused(text), F.lit(self.closer))

    def _defused(self, content: Column) -> Column:
        """Escape turn markers by inserting a space after their first character, so content cannot inject a turn."""
        for marker in (self.opener, self.closer):
            content = F.replace(
                content, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}")
            )
        return content


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Drop prefix conversations and render the rest as text. See `render_conversations` for the output columns."""
    return render_conversations(
        drop_prefix_conversations(turns), template, turns_per_part
    )


def drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Drop conversations that are a prefix of a longer one. Return `conv_id`, 1-based `position`, `role` and `text`.

    Identical conversations are deduplicated to the smallest `conv_id`, nulls last. Branches that diverge from a
    shared prefix are all kept. Conversations are compared by hash, so the text is shuffled only once for filtering,
    turn numbering and rendering.
    """
    cleaned = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"), "text"
    )
    cleaned = cleaned.withColumn("text", text_or_empty()).withColumn(
        "content", _hash("role", "text")
    )
    turn_hashes = pin(cleaned.select("conv_id", "turn", "content"))
    maximal_ids = pin(_get_maximal_conversation_ids(pin(_prefix_hashes(turn_hashes))))

    retained_turns = join_dimension(
        cleaned, maximal_ids, ["conv_id"], "left_semi", keyed_like=turn_hashes
    )
    if not maximal_ids.filter(F.isnull("conv_id")).isEmpty():
        retained_turns = retained_turns.union(cleaned.filter(F.isnull("conv_id")))
    return _number_turns(retained_turns, turn_hashes).select(
        "conv_id", "position", "role", "text"
    )


def render_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render turns from `drop_prefix_conversations` as `conv_id`, `part`, `n_turns`, `text` and `assistant_spans`.

    To bound row size, conversations longer than `turns_per_part` turns are split into parts numbered from 0, which
    concatenate to the full conversation. The spans define the loss mask: each covers an assistant reply and its
    closing marker, as `[start, stop)` code point offsets into the part's text.
    """
    turn_struct = F.struct(
        "position",
        template.header(F.col("role")).alias("header"),
        template.body(F.col("text")).alias("body"),
        (F.col("role") == TRAINED_ROLE).alias("trained"),
    )
    part = F.expr(f"(position - 1) div {turns_per_part}").alias("part")
    parts = turns.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(turn_struct)).alias("pieces")
    )
    rendered_turns = F.transform(
        "pieces",
        lambda turn: F.concat(turn.header, turn.body, F.lit(template.separator)),
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("pieces").cast("long").alias("n_turns"),
        F.array_join(rendered_turns, "").alias("text"),
        _compute_assistant_spans(F.col("pieces"), len(template.separator)).alias(
            "assistant_spans"
        ),
    )


def _hash(*columns: str) -> Column:
    """Return a 128-bit hash of the columns, serialised as JSON to keep value boundaries unambiguous."""
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*columns)), 256), 1, 32))


def _number_turns(turns: DataFrame, turn_hashes: DataFrame) -> DataFrame:
    """Deduplicate turns and add each turn's `position` within its conversation."""
    distinct_turns = repartition_by_keys(turns, ["conv_id"], turn_hashes).distinct()
    return ordered_window(
        distinct_turns, ["conv_id"], _TURN_ORDER, turn_hashes, position=row_number()
    )


def _prefix_hashes(turn_hashes: DataFrame) -> DataFrame:
    """Return each turn's `is_last` flag and the `prefix` hash of the conversation up to that turn.

    The rolling hash is a running sum, in two 64-bit lanes, of the hash of each turn's position and content.
    Unlike a chained hash, a sum can be computed in parallel across tasks for a very long conversation.
    """
    lane_sums = {
        lane: running_sum(
            F.xxhash64(F.lit(lane), "position", "content").cast("decimal(19,0)")
        )
        for lane in ("high", "low")
    }
    numbered = _number_turns(turn_hashes, turn_hashes)
    windowed = ordered_window(
        numbered,
        ["conv_id"],
        _TURN_ORDER,
        turn_hashes,
        successor=next_value(F.col("position")),
        **lane_sums,
    )
    return windowed.select(
        "conv_id",
        F.isnull("successor").alias("is_last"),
        F.struct(*lane_sums).alias("prefix"),
    )


def _get_maximal_conversation_ids(prefixes: DataFrame) -> DataFrame:
    """Return one `conv_id` per distinct conversation that is not a prefix of a longer one.

    Both sides are aggregated before the join, so common prefixes and duplicate conversations do not become hot keys.
    """
    min_conv_id = F.min_by("conv_id", F.struct(F.isnull("conv_id"), "conv_id"))
    full_conversations = (
        prefixes.filter("is_last").groupBy("prefix").agg(min_conv_id.alias("conv_id"))
    )
    proper_prefixes = prefixes.filter(~F.col("is_last")).select("prefix").distinct()
    return full_conversations.join(proper_prefixes, "prefix", "left_anti").select(
        "conv_id"
    )


def _compute_assistant_spans(turn_structs: Column, separator_length: int) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(turn.header)
        stop = start + F.length(turn.body)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(turn.trained, extended_spans).otherwise(acc.spans)
        return F.struct((stop + separator_length).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, stop: int>>")
    return F.aggregate(
        turn_structs,
        F.struct(F.lit(0).alias("length"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans
