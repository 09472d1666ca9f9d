"""Chat formatting: records of many layouts become canonical turns and one templated text.

A record's layout is recognised by a fingerprint, a hash of its nested field
paths, which selects a declarative mapping to turns.  The template marks turns
with control strings; where a text holds one of them itself, a backslash after
its first character keeps it apart, and reading back removes it again.
Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of common chat templates: first character, backslashes already there, the rest.
_CONTROL = r"([<\[])(\\*)(\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"
_ESCAPED = r"([<\[])\\(\\*)(\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"

# Nested field paths of each known layout, as Spark describes them with _ for any scalar, and where its
# turns are: an array with its role and text fields, or one (role, field) after the other.
LAYOUTS = {
    "OBJECT<messages: ARRAY<OBJECT<content: _, role: _>>>": ("messages", "role", "content"),
    "OBJECT<conversations: ARRAY<OBJECT<from: _, value: _>>>": ("conversations", "from", "value"),
    "OBJECT<completion: _, prompt: _>": [("user", "prompt"), ("assistant", "completion")],
    "OBJECT<instruction: _, output: _>": [("user", "instruction"), ("assistant", "output")],
    "OBJECT<answer: _, question: _, system: _>": [("system", "system"), ("user", "question"), ("assistant", "answer")],
}


def layout_fingerprint(record: Column) -> Column:
    """Hash of a JSON record's nested field paths; null for text that isn't JSON."""
    paths = F.schema_of_variant(F.try_parse_json(record))
    return F.xxhash64(F.regexp_replace(paths, r"\b[A-Z]+(\(\d+,\d+\))?(?=[,>]|$)", "_"))


def canonical_turns(record: Column) -> Column:
    """The record's turns as an array of (role, text); null for an unknown layout.

    A null role or text becomes empty.  Roles keep their names, but for the
    common aliases human and gpt.
    """
    turns, mark = F.lit(None), layout_fingerprint(record)
    for paths, mapping in LAYOUTS.items():
        if isinstance(mapping, tuple):
            name, role, text = mapping
            rows = F.from_json(record, f"`{name}` array<struct<`{role}`: string, `{text}`: string>>")[name]
            found = F.transform(rows, lambda r: _turn(r[role], r[text]))
        else:
            row = F.from_json(record, ", ".join(f"`{name}` string" for _, name in mapping))
            found = F.array(*(_turn(F.lit(role), row[name]) for role, name in mapping))
        turns = F.when(mark == F.xxhash64(F.lit(paths)), found).otherwise(turns)
    return turns


def _turn(role: Column, text: Column) -> Column:
    role = F.when(role == "human", "user").when(role == "gpt", "assistant").otherwise(F.coalesce(role, F.lit("")))
    return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """`records` with `formatted` and `loss_spans` in place of the JSON column `record`.

    loss_spans holds start and length, in code points, of each assistant text
    inside `formatted`.  Both are null for an unknown layout.
    """
    def opening(t: Column) -> Column:
        return F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE))

    pieces = F.transform(canonical_turns(F.col(record)), lambda t: F.struct(
        opening(t).alias("opening"), escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")))
    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["opening"])
        span = F.array(F.struct(start.alias("start"), F.length(piece["text"]).alias("length")))
        return F.struct((start + F.length(piece["text"]) + len(END)).alias("at"),
                        F.when(piece["loss"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return (records.withColumn("pieces_of_record", pieces)
            .withColumn("formatted", F.array_join(F.transform(
                "pieces_of_record", lambda p: F.concat(p["opening"], p["text"], F.lit(END))), ""))
            .withColumn("loss_spans", F.aggregate("pieces_of_record", begin, add)["spans"]).drop("pieces_of_record", record))


def read_turns(formatted: Column) -> Column:
    """The array of (role, text) that a formatted chat was made from."""
    chunks = F.split(formatted, rf"\Q{END}\E")
    parts = F.transform(F.slice(chunks, 1, F.size(chunks) - 1), lambda c: F.split(F.substr(c, F.lit(len(START) + 1)),
                                                                                 rf"\Q{MIDDLE}\E", 2))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """What a training job reads back from formatted chats (conv_id, formatted, loss_spans), as digests."""
    chats = chats.withColumns({"turns": read_turns(F.col("formatted")),
                               "loss": loss_text(F.col("formatted"), F.col("loss_spans"))})
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
