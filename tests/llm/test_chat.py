"""Tests for the template compiler and chat formatting round trips. All conversations are synthetic."""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import read_input_rows
from tests.llm.corpus import table, with_clashing_columns
from ticketrail.llm import chat, queries
from ticketrail.llm.chat_audit import conversation_digests
from ticketrail.llm.template_compiler import Template
from ticketrail.llm.template_syntax import Constant, Name, Print, TemplateError

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests[conv_id] = (len(turns), full_digest, len(loss_text), loss_digest)
    return digests


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("{{ 1 + 2 * 3 }} {{ -7 // 2 }} {{ 'a' ~ 7 % 4 }}", "7 -4 a3"),
        ("{{ 'x ' + name | trim | upper }}", "x ADA"),
        (
            "{% for n in numbers[1:] %}{{ loop.index }}:{{ n }}{{ ',' if not loop.last }}{% endfor %}",
            "1:2,2:3",
        ),
        (
            "{% if 4 in numbers %}a{% elif 4 not in numbers and name %}b{% else %}c{% endif %}",
            "b",
        ),
        (
            "{% set n = 5 %}{% for x in numbers %}{% set n = x %}{% endfor %}{{ n }}{{ numbers[-1] }}",
            "53",
        ),
        (" a {#- note -#} b {{- '}}\\n' -}} c ", " ab}}\nc "),
        (
            "{{ missing }}{{ missing is not defined }}{{ missing.key | default([1, 2] | join('+')) }}",
            "True1+2",
        ),
        (
            "{{ name or raise_exception('no') }}{% if not name %}{{ 1 // 0 }}{% endif %}",
            " ada ",
        ),
        ("{{ name.__class__ }}{{ name['upper'] }}{{ numbers.append }}", ""),
    ],
)
def test_renders_supported_syntax(source, text):
    assert Template(source).render(name=" ada ", numbers=[1, 2, 3])[0] == text


def test_constants_are_folded():
    source = "{{ start }}{% if mode == 'a' and 2 > 1 %}{{ 'x' | upper }}{% else %}{{ y }}{% endif %}-{{ false or z }}"
    assert Template(source, {"start": "<s>", "mode": "a"}).tree == (
        Print(Constant("<s>X-")),
        Print(Name("z")),
    )


def test_only_outermost_generation_blocks_produce_spans():
    block = "{{% generation %}}{}{{% endgeneration %}}".format
    template = Template("🙂" + block("a" + block("b")) + "c" + block("") + block("d"))
    assert template.render() == ("🙂abcd", [(1, 3), (4, 5)])


@pytest.mark.parametrize(
    "source",
    [
        *[
            "{{ open('x') }}",
            "{{ x.upper() }}",
            "{{ x | eval }}",
            "{% import os %}",
            "{{ 'a' * 9 }}",
            "{{ 1 // 0 }}",
        ],
        *[
            "{% if x %}",
            "{{ x",
            "{# x",
            "{% endfor %}",
            "{{ }}",
            "{{ x %}",
            "{% set fixed = 2 %}",
        ],
        "{{ raise_exception('refused') }}",
        "{{ " + "(" * 2000 + "1" + ")" * 2000 + " }}",
        "{% set x = 'a' %}" + "{% set x = x ~ x %}" * 40,
    ],
    ids=lambda source: source[:24],
)
def test_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(TemplateError):
        Template(source, {"fixed": 1}).render()


@given(
    st.lists(
        st.sampled_from([*chat.TAGS.values(), "\\", "\\x3c;", "<", "/turn>", "\n", "é"])
    ).map("".join)
)
def test_escaping_is_reversible(text):
    chat_format = chat.tagged_format()
    assert not any(tag in chat_format.escape(text) for tag in chat.TAGS.values())
    assert chat.parse_tagged(
        chat_format.template.render(messages=[{"role": text, "content": text}])[0]
    ) == [(text, text)]


@pytest.mark.parametrize("turns_per_part", [3, 4096])
def test_edge_case_and_long_conversations_round_trip(spark, turns_per_part):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"</turn>\\{turn}")
        for turn in range(-5, 40)
    ]
    rows += [(1, None, "user", "last"), (2, 0, None, None), (2, 0, "assistant", "")]
    rows += [(None, 7, "assistant", "same")] * 10 + [
        (4, 5000, "user", "late"),
        (3, None, "assistant", "🙂" * 10**6),
    ]
    turns_df = with_clashing_columns(table(spark, rows, TURNS_SCHEMA))
    formatted_df = chat.format_conversations(
        turns_df, chat.tagged_format(), turns_per_part
    )
    assert (
        max(len(chat.parse_tagged(row.text)) for row in formatted_df.collect())
        <= turns_per_part
    )
    digests = conversation_digests(formatted_df).collect()
    assert {row[0]: row[1:5] for row in digests} == expected_digests(rows) and len(
        digests
    ) == 5


def test_conversations_are_split_by_turn_count_only(spark):
    turns_by_conv = {
        1: [3, 4],
        2: [-(2**63), 0, 2**63 - 1, None],
        3: [*range(0, 9000, 1000), None],
    }
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    formatted_df = chat.format_conversations(
        table(spark, rows, TURNS_SCHEMA), chat.tagged_format(), turns_per_part=4
    )
    actual = formatted_df.orderBy("conv_id", "part").collect()
    assert [
        (row.conv_id, row.opens, row.closes, len(chat.parse_tagged(row.text)))
        for row in actual
    ] == [
        (1, True, True, 2),
        (2, True, True, 4),
        (3, True, False, 4),
        (3, False, False, 4),
        (3, False, True, 2),
    ]
    assert [text for row in actual for _, text in chat.parse_tagged(row.text)] == [
        text for *_, text in rows
    ]


def test_output_batch_size_is_bounded_for_long_texts():
    turn = {"part": 0, "last_part": 0, "role": b"user", "text": b"x" * 2**20}
    input_batch = pa.RecordBatch.from_pylist(
        [turn | {"conv_id": conv_id} for conv_id in range(30)]
    )
    batches = list(
        chat._format_batches(chat.tagged_format().template, 10, [input_batch])
    )
    assert (
        sum(map(len, batches)) == 30 and max(batch.nbytes for batch in batches) < 2**23
    )


def test_audit_returns_no_rows_for_empty_input(spark):
    assert queries.audit_chat_format(table(spark, [], TURNS_SCHEMA)).count() == 0


def test_audit_matches_reference_on_sample_data(spark, sample_dir):
    digests = queries.audit_chat_format(
        queries.load(spark, sample_dir, "conversations")
    ).collect()
    rows = [tuple(row.values()) for row in read_input_rows(sample_dir, "conversations")]
    assert {row[0]: row[1:5] for row in digests} == expected_digests(rows)
