"""Normalize conversation records from different layouts into turns, using schema fingerprints.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].content``.
Records with the same fingerprint share a schema, so layout detection is cached per fingerprint.
To support a new dataset, declare a ``Layout``; no parsing code is needed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json

from tidelog.llm.arrays import map_texts, text_slices

MAX_CACHED_FINGERPRINTS = 10_000
TURN_SCHEMA = (
    "conv_id bigint, turn bigint, step int, role string, text string, layout string, "
    "fingerprint string"
)


@dataclass(frozen=True)
class TurnSpec:
    """Field paths for extracting turns from a record. Paths are dotted; ``[]`` expands a list.

    Attributes:
        text: paths of the text fields. The first is required; non-empty values are joined with
            blank lines.
        role: a constant role for these turns.
        role_from: path of the role field, used when ``role`` is not set.
        each: path of a list with one turn per item. The other paths are relative to each item.
        optional: whether the turn may be missing. Optional turns with no text are skipped.
    """

    text: Sequence[str]
    role: str | None = None
    role_from: str | None = None
    each: str | None = None
    optional: bool = False

    def paths(self, required: bool) -> set[str]:
        """Return the root-relative paths this spec reads; if ``required``, only mandatory ones."""
        if required and self.optional:
            return set()
        relative_paths = filter(
            None, [self.role_from, *(self.text[:1] if required else self.text)]
        )
        return {f"{self.each}.{path}" if self.each else path for path in relative_paths}

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn."""
        for item in _extract_values(record, self.each) if self.each else [record]:
            text = "\n\n".join(
                part for path in self.text for part in _extract_strings(item, path)
            )
            if text or not self.optional:
                yield self.role or "".join(_extract_strings(item, self.role_from)), text


@dataclass(frozen=True)
class Layout:
    """A conversation format: ordered turn specs and a mapping from source to canonical roles."""

    name: str
    turns: Sequence[TurnSpec]
    roles: Mapping[str, str] = field(default_factory=dict)

    def fit(self, record_paths: set[str]) -> int:
        """Count the record's paths that this layout reads; 0 if a required path is missing."""
        if not all(spec.paths(required=True) <= record_paths for spec in self.turns):
            return 0
        return sum(
            len(spec.paths(required=False) & record_paths) for spec in self.turns
        )

    def read(self, record: object) -> list[tuple[str, str]]:
        """Return the canonical role and the text of each turn."""
        turns = (turn for spec in self.turns for turn in spec.read(record))
        return [(self.roles.get(role, role), text) for role, text in turns]


def _single_exchange_layout(
    name: str, user_paths: Sequence[str], assistant_path: str
) -> Layout:
    return Layout(
        name,
        [
            SYSTEM_TURN,
            TurnSpec(user_paths, "user"),
            TurnSpec([assistant_path], "assistant"),
        ],
    )


SYSTEM_TURN = TurnSpec(["system"], "system", optional=True)
LAYOUTS = (
    Layout(
        "content_parts",
        [
            SYSTEM_TURN,
            TurnSpec(["content[].text"], role_from="role", each="messages[]"),
        ],
    ),
    Layout(
        "messages",
        [SYSTEM_TURN, TurnSpec(["content"], role_from="role", each="messages[]")],
    ),
    Layout(
        "speakers",
        [SYSTEM_TURN, TurnSpec(["value"], role_from="from", each="conversations[]")],
        {"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    _single_exchange_layout("instruction_output", ["instruction", "input"], "output"),
    _single_exchange_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    _single_exchange_layout("prompt_completion", ["prompt"], "completion"),
    _single_exchange_layout("prompt_response", ["prompt"], "response"),
    _single_exchange_layout("question_answer", ["question"], "answer"),
    Layout("single_turn", [TurnSpec(["text"], role_from="role")]),
)


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse ``(conv_id, turn, record)`` rows, where ``record`` is JSON, into one row per turn.

    In the output, ``turn`` is the record's position in its conversation and ``step`` is the turn's
    position in the record. Rows also have ``role``, ``text``, and the record's ``layout`` and
    ``fingerprint``. The layout matching the most paths is used, with ties going to the first.

    A null role or text becomes an empty string, and other non-string values are serialized as
    JSON. A null, malformed or unrecognized record produces one row with a null ``layout`` and the
    raw record as ``text``. Records are not deduplicated or truncated, and extra columns are
    ignored. Does not shuffle.
    """
    typed_df = records_df.selectExpr(
        "CAST(conv_id AS bigint)", "CAST(turn AS bigint)", "CAST(record AS string)"
    )
    return map_texts(typed_df, partial(_read_records, layouts=layouts), TURN_SCHEMA)


def as_records(df: DataFrame) -> DataFrame:
    """Serialize all columns except ``conv_id`` and ``turn`` as JSON for ``normalize_turns``."""
    fields = struct(df.colRegex("`(?!(conv_id|turn)$).*`"))
    record = to_json(fields, {"ignoreNullFields": "false"})
    return df.select("conv_id", "turn", record.alias("record"))


def count_records_by_layout(turns_df: DataFrame) -> DataFrame:
    """Count records per fingerprint and layout, to find schemas that have no layout yet."""
    return (
        turns_df.where("step = 0")
        .groupBy("fingerprint", "layout")
        .agg(count("*").alias("records"), F.min("conv_id").alias("example_conv_id"))
    )


def field_paths(value: object, prefix: str = "") -> set[str]:
    """Return every field path in a JSON value, collapsing list indices to ``[]``."""
    if isinstance(value, list):
        return {f"{prefix}[]"}.union(
            *(field_paths(item, f"{prefix}[]") for item in value)
        )
    if not isinstance(value, dict):
        return set()
    fields = {
        f"{prefix}.{name}" if prefix else name: item for name, item in value.items()
    }
    return set(fields).union(
        *(field_paths(item, path) for path, item in fields.items())
    )


def _read_records(
    batches: Iterator[pa.RecordBatch], layouts: Sequence[Layout]
) -> Iterator[pa.RecordBatch]:
    layout_cache: dict[str, Layout | None] = {}

    def parse_record(raw_json: str | None) -> list[tuple]:
        try:
            record = json.loads(raw_json or "")
            paths = field_paths(record)
        except (ValueError, RecursionError):
            return [(0, None, raw_json, None, None)]
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) == MAX_CACHED_FINGERPRINTS:
                layout_cache.clear()
            candidates = (layout for layout in layouts if layout.fit(paths))
            layout_cache[fingerprint] = max(
                candidates, key=lambda layout: layout.fit(paths), default=None
            )
        if (layout := layout_cache[fingerprint]) is None:
            return [(0, None, raw_json, None, fingerprint)]
        turns = enumerate(layout.read(record))
        return [
            (step, role, text, layout.name, fingerprint) for step, (role, text) in turns
        ]

    string_fields = ("role", "text", "layout", "fingerprint")
    turn_type = pa.struct(
        {"step": pa.int32(), **dict.fromkeys(string_fields, pa.string())}
    )
    for chunk in (
        batch[part] for batch in batches for part in text_slices(batch["record"])
    ):
        turns = pa.array(
            map(parse_record, chunk["record"].to_pylist()), pa.list_(turn_type)
        )
        record_keys = chunk.select(["conv_id", "turn"]).take(
            turns.value_parent_indices()
        )
        columns = [*record_keys.columns, *turns.flatten().flatten()]
        yield pa.record_batch(columns, [*record_keys.column_names, *turn_type.names])


def _extract_values(value: object, path: str) -> list[object]:
    """Return the non-null values at ``path``. A plain string is treated as a single text part."""
    values = [value]
    for segment in path.split("."):
        name = segment.removesuffix("[]")
        values = [item.get(name) if isinstance(item, dict) else item for item in values]
        if segment != name:
            values = [
                x
                for item in values
                for x in (item if isinstance(item, list) else [item])
            ]
    return [item for item in values if item is not None]


def _extract_strings(value: object, path: str) -> list[str]:
    """Return the non-empty values at ``path`` as strings, replacing lone surrogates with ``?``."""
    texts = (
        item if isinstance(item, str) else json.dumps(item, ensure_ascii=False)
        for item in _extract_values(value, path)
    )
    return [text.encode(errors="replace").decode() for text in texts if text]
