"""Audit formatted conversations by parsing them and hashing the content used for training."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pagepulse.llm.chat import parse_turns, unescape_text

_BATCH_ROWS = 256
_DIGEST_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
}


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Return counts and digests for each integer ``conv_id``, using only the formatted text and loss spans.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Partial digests cannot be merged, so the parts of a
    conversation are streamed through one task in order, without buffering the whole conversation.
    """
    schema = pa.schema({"conv_id": pa.int64()} | _DIGEST_FIELDS)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
            for part in batch.slice(start, _BATCH_ROWS).to_pylist()
        )
        digests = (
            {"conv_id": conv_id} | _digest_conversation(group)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(digest_partition, from_arrow_schema(schema))


def _digest_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape_text(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return dict(
        zip(
            _DIGEST_FIELDS,
            (
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            ),
        )
    )
