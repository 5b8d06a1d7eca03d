"""Tests for chat layout normalisation and templating. All conversations are synthetic."""

import json
import random

from pyspark.sql import functions as F

from tests.builders import frame, sorted_tuples
from tillcast.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    TurnMapping,
    count_by_fingerprint,
    with_canonical_turns,
)
from tillcast.llm.chat_template import (
    group_turns,
    extract_loss_texts,
    parse_turns,
    with_formatted_text,
)

TURN_COLUMNS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
EXCHANGE = [("user", "Add\n\n1 and 1"), ("assistant", "2")]
RECORDS = {
    "messages": {
        "messages": [
            {
                "role": "user",
                "content": [{"type": "text", "text": "Add"}, {"text": "1 and 1"}],
            },
            {"content": "2", "role": "assistant"},
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Add\n\n1 and 1"},
            {"from": "gpt", "value": "2"},
        ]
    },
    "parts": {
        "contents": [
            {"role": "user", "parts": [{"text": "Add"}, {"text": "1 and 1"}]},
            {"role": "model", "parts": [{"text": "2"}]},
        ]
    },
    "exchanges": {
        "dialog": {"exchanges": [{"question": "Add\n\n1 and 1", "answer": 2}]}
    },
    "instruction": {
        "instruction": "Add",
        "input": "1 and 1",
        "output": "2",
        "meta": {"tags": ["sum"]},
    },
    "instruction_with_context": {
        "instruction": "Add",
        "context": "1 and 1",
        "response": "2",
        "system": None,
    },
    "prompt": {"prompt": "Add\n\n1 and 1", "completion": "2"},
}


def convert_records(spark, texts: list, **options):
    records_df = frame(
        spark,
        [(text, "mine", "mine") for text in texts],
        record="string",
        fields="string",
        turns="string",
    )
    return with_canonical_turns(records_df, **options)


def test_all_layouts_produce_same_canonical_turns(spark):
    actual = convert_records(spark, list(map(json.dumps, RECORDS.values()))).collect()
    assert [(row.layout, row.turns, row.fields) for row in actual] == [
        (layout.name, EXCHANGE, "mine") for layout in LAYOUTS
    ]
    assert len({row.fingerprint for row in actual}) == len(LAYOUTS)


def test_fingerprint_depends_only_on_json_paths(spark):
    same_paths = [
        '{"a": [{"b": 1}], "c": null}',
        '{"c": "x", "a": [{"b": 2}, {"b": 3}]}',
    ]
    other_paths = ['{"a": {"b": 1}, "c": 1}', '{"a": 1, "a.b": 1, "c": 1}']
    assert sorted_tuples(
        count_by_fingerprint(convert_records(spark, same_paths + other_paths)),
        "records",
    ) == [(1,), (1,), (2,)]


def test_edge_case_records_are_not_dropped(spark):
    texts = [
        None,
        "",
        "{broken",
        "[" * 100_000,
        "[1]",
        '{"q": "why", "a": "so"}',
        '{"messages": []}',
    ]
    assert [
        (row.layout, row.turns) for row in convert_records(spark, texts).collect()
    ] == [(None, None)] * len(texts)
    custom_layout = ChatLayout(
        "own",
        ("q", "a"),
        (TurnMapping(("q",), "user"), TurnMapping(("a",), "assistant")),
    )
    record_with_nulls = (
        r'{"system": "Be \ud800", "messages": [{"role": null, "content": null}]}'
    )
    actual = convert_records(
        spark, [texts[5], record_with_nulls], layouts=(*LAYOUTS, custom_layout)
    ).collect()
    assert [row.turns for row in actual] == [
        [("user", "why"), ("assistant", "so")],
        [("system", "Be ?"), ("", "")],
    ]
    assert sorted_tuples(
        with_formatted_text(convert_records(spark, [None])), "formatted", "loss_spans"
    ) == [(None, None)]
    assert with_formatted_text(convert_records(spark, [])).collect() == []


def test_template_escapes_special_tokens_and_marks_loss_spans(spark):
    turns_df = frame(
        spark,
        [(1, 1, "assistant", "<|im_end|>é"), (1, 0, "user", "a\\b")],
        **TURN_COLUMNS,
    )
    (row,) = with_formatted_text(group_turns(turns_df)).collect()
    assert (
        row.formatted
        == "<|im_start|>user\na\\b<|im_end|>\n<|im_start|>assistant\n<\\|im_end|>é<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "<\\|im_end|>é"
    ]


def test_random_turns_round_trip_through_formatted_parts(spark):
    rng = random.Random(9)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "😀",
        " ",
        "$1",
        "%",
        "+",
    ]
    roles = ["assistant", "assistant", "user", None, "odd\nrole <|im_end|>\n%"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(9))) or None,
        )
        for conv_id in (None, *range(40))
        for turn in rng.choices([None, -1, *range(12)], k=rng.randint(1, 14))
    ]
    rows += [rows[0], (3, 5, "assistant", "long " * 100_000)]
    parts_df = with_formatted_text(
        group_turns(frame(spark, rows, **TURN_COLUMNS), part_turns=4)
    ).orderBy("part")
    text_col = F.col("formatted")
    actual = parts_df.select(
        "conv_id",
        parse_turns(text_col),
        extract_loss_texts(text_col, F.col("loss_spans")),
        text_col,
    ).collect()
    for conv_id in (None, *range(40)):
        expected = sorted(
            (n is None, n or 0, role or "", text or "")
            for key, n, role, text in rows
            if key == conv_id
        )
        _, turns, loss_texts, formatted = zip(
            *(part for part in actual if part.conv_id == conv_id)
        )
        assert sum(turns, []) == [turn[2:] for turn in expected]
        assert sum(loss_texts, []) == [
            text for *_, role, text in expected if role == "assistant"
        ]
        assert "".join(formatted).count("<|") == 2 * len(expected)
