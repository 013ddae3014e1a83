"""Render normalized turns as training text with a loss mask, and parse that text back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidelog.llm.arrays import SLICE_BYTES, SLICE_ROWS, map_texts, text_slices

LOSS_ROLE = "assistant"
TURNS_PER_SECTION = 1024
CHAT_SCHEMA = (
    "conv_id bigint, section bigint, part bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats a turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Within a turn, backslashes are doubled and the three markers are escaped as ``\0``, ``\1`` and
    ``\2`` (the separator only in the role). This prevents content from injecting a turn and makes
    the round trip lossless.
    """

    opening: str = "### "
    closing: str = "</turn>"
    separator: str = ": "

    def __post_init__(self) -> None:
        for marker in self._markers:
            if not marker or re.search(r"[\\012]", marker):
                raise ValueError(
                    f"{marker!r} is empty or holds a character of the escapes"
                )
        for marker in (self.closing, self.separator):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} could overlap the end of the text before it"
                )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.closing, self.separator

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as ``(prefix, escaped body, suffix)``."""
        prefix = f"{self.opening}{_escape(role, self._markers)}{self.separator}"
        return prefix, _escape(text, self._markers[:2]), f"{self.closing}\n"

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each rendered turn."""
        for turn in formatted.split(f"{self.closing}\n")[:-1]:
            role, _, body = turn.removeprefix(self.opening).partition(self.separator)
            yield self.unescape(role), self.unescape(body)

    def unescape(self, escaped: str) -> str:
        """Restore an escaped role or text to its original value."""
        replacements = dict(zip("012\\", (*self._markers, "\\")))
        return re.sub(r"\\(.)", lambda match: replacements[match[1]], escaped)


def _escape(text: str, markers: tuple[str, ...]) -> str:
    text = text.replace("\\", "\\\\")
    for index, marker in enumerate(markers):
        text = text.replace(marker, f"\\{index}")
    return text


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_chars: int = 2**20
) -> DataFrame:
    """Render the output of ``normalize_turns``, skipping records with no layout.

    Each row has a conversation's ``text`` and ``loss_spans``, the half-open code point ranges of
    the assistant messages. Turns are sorted by ``turn`` (nulls last), then by ``step``, role and
    text to break ties deterministically. Duplicate rows are kept. Rows with a null ``conv_id`` are
    treated as one conversation.

    Most conversations fit in one row. Very large ones span several, ordered by ``section`` (nulls
    last) and ``part``. Sections distribute a conversation across tasks, and a part ends after the
    turn that reaches ``part_chars``. Turns are never split. Extra columns are ignored.
    """
    section = expr(f"turn DIV {TURNS_PER_SECTION}").alias("section")
    sorted_df = (
        turns.where(isnotnull("layout"))
        .select("conv_id", section, "turn", "step", "role", "text")
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "step", "role", "text")
        .drop("turn", "step")
    )
    return _map_rows(
        sorted_df,
        partial(_render_chats, template=template, limit=part_chars),
        CHAT_SCHEMA,
    )


def audit_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_chats`` and compute per-conversation checksums for comparison.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Parts are hashed incrementally.
    """
    sort_keys = "conv_id", col("section").asc_nulls_last(), "part"
    sorted_df = chats_df.repartition("conv_id").sortWithinPartitions(*sort_keys)
    parts_df = sorted_df.select("conv_id", "text", "loss_spans")
    return _map_rows(parts_df, partial(_digest_chats, template=template), AUDIT_SCHEMA)


def _render_chats(
    turns: Iterable[tuple], template: ChatTemplate, limit: int
) -> Iterator[tuple]:
    for section_key, section_turns in groupby(turns, key=lambda turn: turn[:2]):
        part, fragments, spans, offset = 0, [], [], 0
        for *_, role, text in section_turns:
            if offset >= limit:
                yield *section_key, part, "".join(fragments), spans
                part = part + 1
                fragments = []
                spans = []
                offset = 0
            prefix, body, suffix = template.render(role, text)
            if role == LOSS_ROLE:
                spans.append((offset + len(prefix), offset + len(prefix) + len(body)))
            fragments += prefix, body, suffix
            offset += len(prefix) + len(body) + len(suffix)
        yield *section_key, part, "".join(fragments), spans


def _digest_chats(parts: Iterable[tuple], template: ChatTemplate) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, key=lambda part: part[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, spans in conv_parts:
            formatted_chars += len(formatted)
            for role, text in template.parse(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in spans:
                text = template.unescape(formatted[span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _map_rows(
    df: DataFrame, func: Callable[..., Iterator[tuple]], result_schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, emitting its output in bounded batches."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(result_schema)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[part] for batch in batches for part in text_slices(batch["text"])
        )
        buffer, buffered_chars = [], 0
        for row in func(
            row for chunk in chunks for row in zip(*chunk.to_pydict().values())
        ):
            buffer.append(row)
            buffered_chars += sum(len(value) for value in row if isinstance(value, str))
            if buffered_chars >= SLICE_BYTES or len(buffer) == SLICE_ROWS:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffered_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return map_texts(df, map_partition, result_schema)
