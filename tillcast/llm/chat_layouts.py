"""Normalization of chat records to canonical turns, with layouts detected by a fingerprint of the field paths."""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillcast.llm.frames import with_struct_fields

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_CONVERTED_TYPE = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": _TURNS_TYPE}
)


@dataclass(frozen=True)
class TurnMapping:
    """A rule that extracts one turn, using either a fixed `role` or the value at `role_at`.

    The texts at `text_at` are joined with a blank line. Paths are dot-separated field names, with `[]` marking a
    list. An `optional` turn is skipped if it has no text.
    """

    text_at: tuple[str, ...]
    role: str = ""
    role_at: str | None = None
    optional: bool = False

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        texts = [
            text
            for path in self.text_at
            for text in _texts_at_path(record, path)
            if text
        ]
        if texts or not self.optional:
            yield (
                next(_texts_at_path(record, self.role_at), "")
                if self.role_at
                else self.role
            ), "\n\n".join(texts)


@dataclass(frozen=True)
class ForEach:
    """A rule that applies the `turns` mappings to each element of a list, with paths relative to the element."""

    path: str
    turns: tuple[TurnMapping, ...]

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        return (
            turn
            for element in _values_at_path(record, self.path)
            for mapping in self.turns
            for turn in mapping.read(element)
        )


@dataclass(frozen=True)
class ChatLayout:
    """Extraction rules for records that contain every path in `needs`. `roles` maps role names to canonical ones."""

    name: str
    needs: tuple[str, ...]
    rules: tuple[TurnMapping | ForEach, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: object) -> list[tuple[str, str]]:
        return [
            (self.roles.get(role, role), text)
            for rule in self.rules
            for role, text in rule.read(record)
        ]


_SYSTEM_TURN = TurnMapping(
    ("system", "system_prompt", "system_instruction.parts[].text"),
    "system",
    optional=True,
)

# Layouts commonly found in public datasets. The first one that matches a fingerprint is used.
LAYOUTS = (
    ChatLayout(
        "messages",
        ("messages[].role", "messages[].content"),
        (
            _SYSTEM_TURN,
            ForEach(
                "messages[]",
                (TurnMapping(("content", "content[].text"), role_at="role"),),
            ),
        ),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_TURN,
            ForEach("conversations[]", (TurnMapping(("value",), role_at="from"),)),
        ),
        {"human": "user", "gpt": "assistant"},
    ),
    ChatLayout(
        "parts",
        ("contents[].role", "contents[].parts[].text"),
        (
            _SYSTEM_TURN,
            ForEach("contents[]", (TurnMapping(("parts[].text",), role_at="role"),)),
        ),
        {"model": "assistant"},
    ),
    ChatLayout(
        "exchanges",
        ("dialog.exchanges[].question", "dialog.exchanges[].answer"),
        (
            _SYSTEM_TURN,
            ForEach(
                "dialog.exchanges[]",
                (
                    TurnMapping(("question",), "user"),
                    TurnMapping(("answer",), "assistant"),
                ),
            ),
        ),
    ),
    ChatLayout(
        "instruction",
        ("instruction", "output"),
        (
            _SYSTEM_TURN,
            TurnMapping(("instruction", "input"), "user"),
            TurnMapping(("output",), "assistant"),
        ),
    ),
    ChatLayout(
        "instruction_with_context",
        ("instruction", "response"),
        (
            _SYSTEM_TURN,
            TurnMapping(("instruction", "context"), "user"),
            TurnMapping(("response",), "assistant"),
        ),
    ),
    ChatLayout(
        "prompt",
        ("prompt", "completion"),
        (
            _SYSTEM_TURN,
            TurnMapping(("prompt",), "user"),
            TurnMapping(("completion",), "assistant"),
        ),
    ),
)


def with_canonical_turns(
    records_df: DataFrame,
    column: str = "record",
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Add each JSON record's schema `fingerprint`, matching `layout` and `turns` (role and text).

    The fingerprint is a hash of the set of nested field paths, so it ignores field order, list lengths and values.
    Layout matching is cached per fingerprint rather than repeated per record. No shuffle is required.

    A null text or role becomes an empty string, and numbers and booleans are serialized as JSON. Records that match
    no layout are kept with null layout and turns; null or invalid JSON also gets a null fingerprint. Rows are not
    deduplicated. Other columns are preserved unless their names collide with an added column.
    """

    @F.arrow_udf(from_arrow_type(_CONVERTED_TYPE))
    def convert(texts: pa.Array) -> pa.Array:
        layout_cache: dict[str, ChatLayout | None] = {}
        rows = []
        for text in texts.to_pylist():
            try:
                record = json.loads(text or "")
                paths = set(field_paths(record))
            except (ValueError, RecursionError):
                rows.append((None, None, None))
                continue
            key = fingerprint(paths)
            if key not in layout_cache:
                layout_cache[key] = next(
                    (layout for layout in layouts if paths.issuperset(layout.needs)),
                    None,
                )
            layout = layout_cache[key]
            rows.append(
                (key, layout.name, layout.turns(record))
                if layout
                else (key, None, None)
            )
        return pa.array(rows, _CONVERTED_TYPE)

    return with_struct_fields(records_df, convert(F.col(column).cast("string")))


def count_by_fingerprint(converted_df: DataFrame) -> DataFrame:
    """Count `records` per fingerprint. Fingerprints with a null layout still need a mapping."""
    return converted_df.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("records")
    )


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Recursively yield the path of every field."""
    if isinstance(value, dict):
        for name, child in value.items():
            quoted = (
                json.dumps(name) if "." in name or "[" in name or not name else name
            )
            yield (child_path := f"{path}.{quoted}" if path else quoted)
            yield from field_paths(child, child_path)
    elif isinstance(value, list):
        for element in value:
            yield from field_paths(element, f"{path}[]")


def fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b(
        json.dumps(sorted(paths)).encode(), digest_size=16
    ).hexdigest()


def _values_at_path(record: object, path: str) -> list:
    matches = [record]
    for segment in path.split("."):
        matches = [
            value.get(segment.removesuffix("[]"))
            for value in matches
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            matches = [
                element
                for value in matches
                if isinstance(value, list)
                for element in value
            ]
    return matches


def _texts_at_path(record: object, path: str) -> Iterator[str]:
    for value in _values_at_path(record, path):
        if isinstance(value, str):
            # JSON allows unpaired surrogates, which cannot be encoded as UTF-8.
            yield value.encode(errors="replace").decode()
        elif isinstance(value, int | float):
            yield json.dumps(value)
