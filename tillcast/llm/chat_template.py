"""Chat template for formatting turns as training text with a loss mask, and parsing them back.

A turn is formatted as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. Within the text, `<|`
is escaped as `<\\|`, adding one backslash to any already present, so that content cannot open or close a turn. All
other text is left unchanged. Roles are percent-encoded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.frames import with_struct_fields

START_TOKEN = "<|im_start|>"
END = "<|im_end|>\n"


def group_turns(turns_df: DataFrame, part_turns: int = 256) -> DataFrame:
    """Aggregate turn rows (`conv_id`, `turn`, `role`, `text`) into an ordered `turns` array per `conv_id` and `part`.

    Each part covers `part_turns` turn numbers, so very long conversations are split across tasks. Concatenating the
    formatted parts in order gives the full formatted conversation.

    A null role or text becomes an empty string. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept. Rows with a null id form a single conversation. Other columns are ignored.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias(
        "number"
    )
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turns = F.transform(
        F.sort_array(F.collect_list(F.struct(turn_number, role, text))),
        lambda t: t.dropFields("number"),
    )
    return turns_df.groupBy(
        "conv_id", F.floor(turn_number / part_turns).alias("part")
    ).agg(turns.alias("turns"))


def with_formatted_text(
    conversations_df: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Render `turns` as `formatted` text and add `loss_spans`, the `start` and `end` of each `trained_role` text.

    Spans are zero-based code point offsets into the formatted text, and an empty text has an empty span. A null role
    or text is treated as empty. An empty `turns` array yields an empty string, and a null one yields nulls. Other
    columns are preserved unless their names collide with an added column.
    """

    def format_turn(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        return F.struct(
            F.concat(F.lit(START_TOKEN), F.url_encode(role), F.lit("\n")).alias("head"),
            escape(F.coalesce(turn["text"], F.lit(""))).alias("body"),
            (role == trained_role).alias("is_trained"),
        )

    def accumulate_spans(acc: Column, block: Column) -> Column:
        start = acc["written"] + F.length(block["head"])
        end = start + F.length(block["body"])
        spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(block["is_trained"], spans).otherwise(acc["spans"])
        return F.struct((end + len(END)).alias("written"), spans.alias("spans"))

    blocks = F.transform("turns", format_turn)
    formatted = F.array_join(
        F.transform(
            blocks, lambda block: F.concat(block["head"], block["body"], F.lit(END))
        ),
        "",
    )
    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<written: long, spans: array<struct<start: long, end: long>>>"
    )
    spans = F.aggregate(blocks, initial, accumulate_spans)["spans"]
    return with_struct_fields(
        conversations_df,
        F.struct(formatted.alias("formatted"), spans.alias("loss_spans")),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of turns (role and text)."""

    def parse_turn(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(START_TOKEN) + 1)))
        return F.struct(
            role.alias("role"),
            unescape(F.substr(block, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.filter(F.split(formatted, rf"\Q{END}\E"), lambda block: block != ""),
        parse_turn,
    )


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Extract the original, unescaped text of each loss span."""
    return F.transform(
        spans,
        lambda span: unescape(
            F.substr(formatted, span.start + 1, span.end - span.start)
        ),
    )
