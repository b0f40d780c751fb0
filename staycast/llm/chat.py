"""Format conversations for training using a finite-state machine over their roles.

The state is the previous turn's role. Each turn is a transition that is validated against the
template and emits the turn's segments. A transition depends only on the previous role, so long
conversations are split into slices that are processed in parallel, each starting from the final
state of the previous slice.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate, unescape
from staycast.operators.lookup import apply_join_hint
from staycast.session import checkpointed

_AUDIT_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, problem string"
)
_AUDIT_BATCH_SIZE = 10_000


def _with_state(turns_df: DataFrame) -> DataFrame:
    """Add each turn's ``position``, ``state`` (previous role, initially null) and ``last`` flag."""
    sort_key = F.struct(F.col("turn").isNull(), "turn", "role")
    slice_window = Window.partitionBy("slice.conversation").orderBy(
        F.asc_nulls_last("slice.number")
    )
    boundaries_df = checkpointed(
        turns_df.groupBy("slice")
        .agg(F.count("*").alias("turns"), F.max(sort_key).role.alias("final_role"))
        .select(
            "slice",
            (F.sum("turns").over(slice_window) - F.col("turns")).alias("turns_before"),
            F.lag("final_role").over(slice_window).alias("role_before"),
            F.lead("turns").over(slice_window).alias("turns_after"),
        )
        .where((F.col("turns_before") > 0) | (F.col("turns_after") > 0))
    )
    turn_window = Window.partitionBy("conversation", "number").orderBy(sort_key, "text")
    local_state_df = turns_df.withColumns(
        {
            "position": F.row_number().over(turn_window) - 1,
            "state": F.lag("role").over(turn_window),
            "last": F.lead("role").over(turn_window).isNull(),
        }
    )
    return local_state_df.join(
        apply_join_hint(boundaries_df), "slice", "left"
    ).withColumns(
        {
            "position": F.col("position") + F.coalesce("turns_before", F.lit(0)),
            "state": F.coalesce("state", "role_before"),
            "last": F.col("last") & F.col("turns_after").isNull(),
        }
    )


def _validation_error(template: ChatTemplate) -> Column:
    role, state = F.col("role"), F.col("state")
    is_allowed = F.when(state.isNull(), role.isin(*template.first))
    for name, rule in template.roles.items():
        is_allowed = is_allowed.when(state == name, role.isin(*rule.followers))
    may_end = role.isin(
        *(name for name, rule in template.roles.items() if rule.may_end)
    )
    return (
        F.when(~role.isin(*template.roles), "unknown role")
        .when(~is_allowed.otherwise(False), "out of order")
        .when(F.col("last") & ~may_end, "unfinished")
    )


def _build_segments(template: ChatTemplate) -> Column:
    def marker_segment(content: str, loss: bool = False) -> Column:
        return F.struct(F.lit(content).alias("content"), F.lit(loss).alias("loss"))

    def escaped_segment(column: str, loss: bool = False) -> Column:
        content = F.regexp_replace(column, template.to_escape, r"$0\\")
        return F.struct(content.alias("content"), F.lit(loss).alias("loss"))

    prefix, separator, suffix = map(marker_segment, template.unknown)
    turn = F.array(
        prefix, escaped_segment("role"), separator, escaped_segment("text"), suffix
    )
    for name, rule in template.roles.items():
        closing = marker_segment(rule.closing, rule.loss_on_closing)
        parts = F.array(
            marker_segment(rule.opening),
            escaped_segment("text", rule.loss_on_text),
            closing,
        )
        turn = F.when(F.col("role") == name, parts).otherwise(turn)
    start = F.when(
        F.col("state").isNull(), F.array(marker_segment(template.start))
    ).otherwise(F.array())
    return F.concat(start, turn)


def format_turns(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    *,
    key: str = "conv_id",
    slice_turns: int = 4096,
) -> DataFrame:
    """Convert ``(key, turn, role, text)`` to ``(key, position, part, content, loss, problem)``.

    Concatenating ``content`` by ``position`` and ``part`` gives a conversation's formatted text,
    and ``loss`` marks the segments to train on. Markers within the text are escaped. Every turn is
    formatted, and ``problem`` holds its validation error, if any: ``unknown role``,
    ``out of order``, or ``unfinished`` for a final turn whose role cannot end a conversation.

    Null texts and roles become empty strings, and text is never truncated. Null turn numbers sort
    last, ties are broken by role and then text, and duplicate rows are kept. Rows with a null key
    form one conversation. Other columns are ignored, and empty input produces no rows.
    """
    sliced_df = turns_df.select(
        F.col(key).alias("conversation"),
        F.floor(F.col("turn") / slice_turns).alias("number"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    ).withColumn("slice", F.struct("conversation", "number"))
    segments_df = _with_state(sliced_df).select(
        F.col("conversation").alias(key),
        "position",
        _validation_error(template).alias("problem"),
        F.posexplode(_build_segments(template)).alias("part", "segment"),
    )
    return segments_df.select(key, "position", "part", "segment.*", "problem")


def _parse_conversation(
    segments: Iterable[tuple], template: ChatTemplate, marker_pattern: re.Pattern
) -> tuple:
    """Incrementally parse one conversation using only its markers and return its audit fields."""
    role_by_opening = {rule.opening: name for name, rule in template.roles.items()}
    closing_markers = {
        template.unknown[2],
        *(rule.closing for rule in template.roles.values()),
    }
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    role, remainder, first_error = None, "", None
    for _, content, loss, error in segments:
        *parts, remainder = marker_pattern.split(remainder + content)
        for text, marker in zip(parts[::2], parts[1::2]):
            if marker in closing_markers:
                turns_hash.update(f"{role}\n{unescape(text)}\n".encode())
                n_turns += 1
            role = (
                unescape(text)
                if marker == template.unknown[1]
                else role_by_opening.get(marker)
            )
        if loss:
            loss_hash.update((unescaped := unescape(content)).encode())
            loss_chars += len(unescaped)
        formatted_chars += len(content)
        first_error = first_error or error
    checksum_fields = (turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest())
    return n_turns, *checksum_fields, formatted_chars, first_error


def audit_conversations(
    segments_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    key: str = "conv_id",
) -> DataFrame:
    """Parse formatted conversations to audit them for missing, extra or incorrectly masked text.

    Returns one row per conversation with ``n_turns``, ``turns_sha256`` (over each turn's role and
    text, both newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the unescaped text
    included in the loss), ``formatted_chars`` and the first ``problem``. Hashing requires segments
    in order, but conversations are streamed rather than held in memory.
    """
    sorted_df = segments_df.repartition(key).sortWithinPartitions(
        key, "position", "part"
    )
    sorted_df = sorted_df.select(key, "content", "loss", "problem")
    schema = StructType([sorted_df.schema[0], *StructType.fromDDL(_AUDIT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    marker_pattern = re.compile(f"({'|'.join(map(re.escape, template.markers))})")

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        conversations = groupby(rows, itemgetter(0))
        audits = (
            (conv_id, *_parse_conversation(segments, template, marker_pattern))
            for conv_id, segments in conversations
        )
        for audit_batch in batched(audits, _AUDIT_BATCH_SIZE):
            yield pa.record_batch(list(zip(*audit_batch)), schema=arrow_schema)

    return sorted_df.mapInArrow(audit_partition, schema)


def format_and_audit(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    key: str = "conv_id",
) -> DataFrame:
    """Run ``format_turns`` and then ``audit_conversations``, shuffling the text only once."""
    segments_df = format_turns(turns_df.repartition(key), template, key=key)
    return audit_conversations(segments_df, template, key)
