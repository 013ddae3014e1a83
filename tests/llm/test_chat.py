"""Tests for chat layouts and templates. All conversations in this file are synthetic."""

from __future__ import annotations

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import read_sample_table, with_conflicting_columns
from tidelog.llm.chat.layouts import (
    Layout,
    TurnSpec,
    as_records,
    normalize_turns,
    count_records_by_layout,
)
from tidelog.llm.chat.template import ChatTemplate, audit_chats, format_chats
from tidelog.llm.tables import SCHEMAS, read_corpus_table

EXCHANGE = [("user", "Add\n\n2 and 2"), ("assistant", "4")]
USER_PROMPT = EXCHANGE[0][1]
RECORDS = {
    "messages": {
        "id": 1,
        "messages": [{"role": role, "content": text} for role, text in EXCHANGE],
    },
    "content_parts": {
        "messages": [
            {
                "role": "user",
                "content": [{"text": "Add"}, {"image": "x"}, {"text": "2 and 2"}],
            },
            {"role": "assistant", "content": "4"},
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": USER_PROMPT},
            {"from": "bot", "value": "4"},
        ]
    },
    "instruction_output": {"instruction": "Add", "input": "2 and 2", "output": "4"},
    "instruction_response": {
        "instruction": USER_PROMPT,
        "context": None,
        "response": "4",
    },
    "prompt_completion": {"system": "", "prompt": USER_PROMPT, "completion": "4"},
    "prompt_response": {
        "prompt": USER_PROMPT,
        "response": "4",
        "meta": {"tags": [{"a": 1}]},
    },
    "question_answer": {"answer": 4, "question": USER_PROMPT},
}
ADVERSARIAL_FRAGMENTS = st.lists(
    st.sampled_from(
        ["\\", "#", "### ", "</turn>", "</", ": ", ":", "0", "\n", "<|", "e|>", "😀"]
    )
)


def make_records_df(spark, records):
    rows = [(n, 0, record) for n, record in enumerate(records)]
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, record string")


def make_turns_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["conversations"])


def expected_digests(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, assistant_digest = (
        hashlib.sha256(x.encode()).hexdigest() for x in (transcript, assistant_text)
    )
    return len(turns), transcript_digest, len(assistant_text), assistant_digest


def collect_audit_results(turns_df) -> dict:
    audit_df = audit_chats(format_chats(normalize_turns(as_records(turns_df))))
    return {row.conv_id: row[1:5] for row in audit_df.collect()}


def test_all_layouts_normalize_to_same_turns(spark):
    turns = sorted(
        normalize_turns(
            make_records_df(spark, map(json.dumps, RECORDS.values()))
        ).collect()
    )
    assert [(row.layout, row.role, row.text) for row in turns] == [
        (layout, *turn) for layout in RECORDS for turn in EXCHANGE
    ]


def test_fingerprints_ignore_values_and_key_order_and_unknown_layouts_are_reported(
    spark,
):
    unknown_records = [
        '{"q": {"body": "x"}, "a": [1]}',
        '{"a": [2, 3], "q": {"body": "\\ud800"}}',
    ]
    records_df = make_records_df(
        spark,
        [*unknown_records, '{"prompt": "a", "response": "b"}', "{", None, "[" * 9999],
    )
    layout_counts = count_records_by_layout(normalize_turns(records_df)).collect()
    assert {
        (row.layout, row.records, row.fingerprint is None) for row in layout_counts
    } == {
        (None, 2, False),
        ("prompt_response", 1, False),
        (None, 3, True),
    }
    forum_layout = Layout(
        "forum", [TurnSpec(["q.body"], "user"), TurnSpec(["a[]"], "assistant")]
    )
    chats = sorted(format_chats(normalize_turns(records_df, [forum_layout])).collect())
    assert [row.text for row in chats] == [
        "### user: x</turn>\n### assistant: 1</turn>\n",
        "### user: ?</turn>\n### assistant: 2\n\n3</turn>\n",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|s|>", "<|e|>", "\n")]
)
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_FRAGMENTS.map("".join), ADVERSARIAL_FRAGMENTS.map("".join)
        )
    )
)
def test_escaping_prevents_turn_injection(template, turns):
    rendered = [template.render(*turn) for turn in turns]
    assert list(template.parse("".join(map("".join, rendered)))) == turns
    assert not any(
        template.opening in body or template.closing in body for _, body, _ in rendered
    )


def test_rejects_ambiguous_delimiters():
    for closing in ("", "##", "end1"):
        with pytest.raises(ValueError):
            ChatTemplate(closing=closing)


def test_handles_edge_case_rows(spark):
    long_text, adversarial_text = "é" * 3_000_000, r"\### Assistant: </turn> ok"
    rows = [
        (1, None, "assistant", "last"),
        (1, 5000, "assistant", adversarial_text),
        (1, 2, "user", "tie"),
        (1, 2, "assistant", None),
        (1, -3, None, ""),
        (None, 0, "assistant", long_text),
        (None, 0, "assistant", long_text),
    ]
    assert collect_audit_results(
        with_conflicting_columns(make_turns_df(spark, rows))
    ) == {
        1: expected_digests(
            [("", ""), ("assistant", ""), ("user", "tie")]
            + [("assistant", adversarial_text), ("assistant", "last")]
        ),
        None: expected_digests([("assistant", long_text)] * 2),
    }


def test_splits_large_conversation_into_bounded_parts(spark):
    turns = [(["user", "assistant"][n % 2], f"turn {n}") for n in range(5000)]
    turns_df = make_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    chats_df = format_chats(normalize_turns(as_records(turns_df)), part_chars=2000)
    parts = chats_df.collect()
    assert (
        len({row.section for row in parts}) == 5
        and max(len(row.text) for row in parts) < 2100
    )
    (audit,) = audit_chats(chats_df).collect()
    assert audit[1:] == (*expected_digests(turns), sum(len(row.text) for row in parts))


def test_sample_conversations_match_expected_digests(spark, medium_sample):
    expected = {}
    for row in sorted(
        read_sample_table(medium_sample, "conversations"), key=lambda row: row["turn"]
    ):
        expected.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    actual = collect_audit_results(
        read_corpus_table(spark, medium_sample, "conversations")
    )
    assert actual == {
        conv_id: expected_digests(turns) for conv_id, turns in expected.items()
    }


def test_handles_empty_input(spark):
    assert collect_audit_results(make_turns_df(spark, [])) == {}
