"""Vectorized chat formatting on Arrow buffers.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. For a batch of conversations, byte offsets are
computed from the segment lengths, and one scatter per segment type copies the bytes into a single Arrow buffer.

To prevent marker injection, text is escaped by adding a backslash wherever ``<`` and ``|`` are separated by zero
or more backslashes. Parsing removes it again. All other text is unchanged.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.columns import floor_div
from pagepulse.llm.batches import map_slices, lengths_to_offsets

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 1024

_MAX_TURN_INDEX = 2**63 - 1
_FORMATTED_SCHEMA = "struct<text:string,loss_spans:array<struct<start:long,end:long>>>"
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text with a loss mask.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``, the end-exclusive code point ranges of the
    ``trained_role`` messages. Each conversation yields one row unless its turn numbers or row count exceed
    ``turns_per_part``. In that case it is split across tasks; concatenate its rows in ``part`` order to rebuild it.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and then
    text, and duplicates are kept. Null IDs form one conversation. Other columns are ignored, and empty input
    returns no rows.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN_INDEX))
    normalized = turns.select(
        "conv_id",
        floor_div(turn, turns_per_part).alias("section"),
        turn.alias("turn"),
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy("conv_id", "section").orderBy("turn", "role", "text")
        )
        - 1
    )
    parts = (
        normalized.withColumn("place", row_index)
        .groupBy(
            "conv_id",
            "section",
            floor_div(F.col("place"), turns_per_part).alias("overflow"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "turns"
            )
        )
    )
    formatted = map_slices(
        F.col("turns"),
        lambda batch: _format_batch(batch, trained_role),
        _FORMATTED_SCHEMA,
    )
    return parts.select(
        "conv_id", F.struct("section", "overflow").alias("part"), formatted.alias("out")
    ).select("conv_id", "part", "out.*")


def _format_batch(conversations: pa.ListArray, trained_role: str) -> pa.StructArray:
    turns = conversations.flatten()
    roles = _escape_roles(turns.field("role"))
    texts = _escape_texts(turns.field("text"))
    start, newline, end = (
        pa.repeat(marker, len(turns)) for marker in (TURN_START, "\n", TURN_END)
    )
    segments = [start, roles, newline, texts, end]
    text_segment_index = 3
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    segment_offsets = turn_offsets * len(segments)

    byte_offsets = lengths_to_offsets(
        np.column_stack([pc.binary_length(segment) for segment in segments])
    )
    buffer = pa.allocate_buffer(byte_offsets[-1])
    for index, segment in enumerate(segments):
        _scatter(
            segment,
            byte_offsets[index : -1 : len(segments)],
            np.frombuffer(buffer, np.uint8),
        )
    conversation_offsets = pa.array(byte_offsets[segment_offsets], pa.int32())
    formatted = pa.StringArray.from_buffers(
        len(conversations), conversation_offsets.buffers()[1], buffer
    )

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments])
    )
    loss_turns = np.flatnonzero(pc.equal(turns.field("role"), trained_role))
    base_offsets = char_offsets[
        segment_offsets[np.searchsorted(turn_offsets, loss_turns, "right") - 1]
    ]
    loss_segments = loss_turns * len(segments) + text_segment_index
    spans = pa.StructArray.from_arrays(
        [
            char_offsets[loss_segments] - base_offsets,
            char_offsets[loss_segments + 1] - base_offsets,
        ],
        ["start", "end"],
    )
    loss_spans = pa.ListArray.from_arrays(
        np.searchsorted(loss_turns, turn_offsets), spans
    )
    return pa.StructArray.from_arrays([formatted, loss_spans], ["text", "loss_spans"])


def _scatter(strings: pa.Array, dest_offsets: np.ndarray, output: np.ndarray) -> None:
    """Copy each string's bytes to its offset in ``output``. ``strings`` must be a newly built array, not a slice."""
    lengths = pc.binary_length(strings).to_numpy()
    source_offsets = lengths_to_offsets(lengths)
    indices = np.repeat(dest_offsets - source_offsets[:-1], lengths)
    indices += np.arange(len(indices))
    output[indices] = np.frombuffer(strings.buffers()[2], np.uint8, len(indices))


def _escape_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*\|)", r"<\\\1")


def _escape_roles(roles: pa.Array) -> pa.Array:
    """Escape backslashes and pipes, and also newlines because a role must fit on one line."""
    return pc.replace_substring(
        pc.replace_substring_regex(roles, r"([\\|])", r"\\\1"), "\n", r"\n"
    )


def unescape_text(text: str) -> str:
    """Reverse the escaping applied to a turn's text during formatting."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and text of each turn in a formatted conversation."""
    for turn in _TURN_PATTERN.finditer(formatted):
        yield re.sub(
            r"\\(.)", lambda escape: escape[1].replace("n", "\n"), turn[1]
        ), unescape_text(turn[2])
