"""Chat training texts from records of any known layout, chosen by schema fingerprint.

The nested field paths of a record are hashed; the hash selects a declarative mapping that
turns the record into canonical turns of role and text. A template then writes the turns between
control strings. Control strings inside a text get one more backslash in front, and lose it when
the text is read back, so no text can end a turn or start one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "\n<|im_end|>\n"
# Strings that have a meaning to chat models: turn marks, sentence marks and instruction brackets.
CONTROL = r"(<\|[a-z_]+\|>|</?s>|\[/?INST\])"
TURNS = "array<struct<role string, text string>>"

# Field paths of each layout, and the SQL for its turns from the parsed record ``r``.
LAYOUTS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>":
        "transform(variant_get(r, '$.messages', 'array<struct<role string, content string>>'), m -> (m.role, m.content))",
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>":
        "transform(variant_get(r, '$.conversations', 'array<struct<`from` string, value string>>'), m -> "
        "(CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END, m.value))",
    "OBJECT<prompt, response>":
        "array(('user', variant_get(r, '$.prompt', 'string')), ('assistant', variant_get(r, '$.response', 'string')))",
    "OBJECT<completion, prompt>":
        "array(('user', variant_get(r, '$.prompt', 'string')), ('assistant', variant_get(r, '$.completion', 'string')))",
    "OBJECT<prompt, response, system>":
        "array(('system', variant_get(r, '$.system', 'string')), ('user', variant_get(r, '$.prompt', 'string')), "
        "('assistant', variant_get(r, '$.response', 'string')))",
    "OBJECT<instruction, output>":
        "array(('user', variant_get(r, '$.instruction', 'string')), ('assistant', variant_get(r, '$.output', 'string')))",
    "OBJECT<input, instruction, output>":
        "array(('user', concat_ws('\\n', variant_get(r, '$.instruction', 'string'), nullif(variant_get(r, '$.input', 'string'), ''))), "
        "('assistant', variant_get(r, '$.output', 'string')))",
}


def field_paths(record: Column) -> Column:
    """Nested field names of a parsed record in sorted order, without the types of its values."""
    return F.regexp_replace(F.schema_of_variant(record), r": [A-Z][A-Z0-9_]*(\([0-9, ]*\))?(?=[,>])", "")


def struct_paths(kind: DataType) -> str:
    """Nested field names of a column's type, written as :func:`field_paths` does."""
    if isinstance(kind, ArrayType):
        return f"ARRAY<{struct_paths(kind.elementType)}>"
    if not isinstance(kind, StructType):
        return ""
    inner = [(f.name, struct_paths(f.dataType)) for f in sorted(kind.fields, key=lambda f: f.name)]
    return "OBJECT<" + ", ".join(f"{name}: {paths}" if paths else name for name, paths in inner) + ">"


def canonical_turns(records: DataFrame, record: str, turns: str = "turns", layout: str = "layout") -> DataFrame:
    """Add ``turns``, an array of role and text, and ``layout``, the fingerprint of the record's field paths.

    ``record`` is a column of JSON text or a struct. A JSON text that can't be parsed has a NULL fingerprint; it and
    records of an unknown layout stay, with NULL turns. The parser takes strings of up to 20 million characters; in a
    struct they may be longer. NULL roles and texts become ''.
    """
    filled = lambda turns: F.transform(turns, lambda t: F.struct(F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text")))
    kind = records.schema[record].dataType
    if isinstance(kind, StructType):  # all rows have one layout, and its fields can be named directly
        paths = struct_paths(kind)
        mapping = re.sub(r"variant_get\(r, '\$\.(\w+)', 'string'\)", rf"cast(`{record}`.\1 as string)", LAYOUTS.get(paths, "NULL"))
        mapping = re.sub(r"variant_get\(r, '\$\.(\w+)', '[^']*'\)", rf"`{record}`.\1", mapping)
        return records.withColumns({layout: F.xxhash64(F.lit(paths)), turns: filled(F.expr(f"cast({mapping} as {TURNS})"))})
    parsed = F.try_parse_json(F.col(record))
    mark = F.xxhash64(field_paths(parsed))
    chosen = None
    for paths, mapping in LAYOUTS.items():
        known = F.xxhash64(F.lit(paths))
        own = F.expr(f"transform(array(try_parse_json(`{record}`)), r -> cast({mapping} as {TURNS}))[0]")
        chosen = F.when(mark == known, own) if chosen is None else chosen.when(mark == known, own)
    return records.withColumns({layout: F.when(parsed.isNotNull(), mark), turns: filled(chosen)})


def escape(text: Column) -> Column:
    """Put a backslash before every control string and the backslashes that lead to it."""
    return F.regexp_replace(text, r"(\\*)" + CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"\\(\\*)" + CONTROL, "$1$2")


def _role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def format_turns(chats: DataFrame, turns: str = "turns", parts: str = "parts", loss: str = "loss") -> DataFrame:
    """Add ``parts``, the formatted turns whose concatenation is the training text, and ``loss``.

    ``loss`` is the loss mask: for each part the first character and the number of characters that count in
    training, in code points. That is the text of the assistant's turns, each once; other parts have 0 characters.
    """
    heads = lambda t: F.concat(F.lit(START), _role(t.role), F.lit("\n"))
    return chats.withColumns({
        parts: F.transform(turns, lambda t: F.concat(heads(t), escape(t.text), F.lit(END))),
        loss: F.transform(turns, lambda t: F.struct(
            F.length(heads(t)).alias("start"), F.when(t.role == "assistant", F.length(escape(t.text))).otherwise(0).alias("chars")))})


def read_turns(formatted: Column) -> Column:
    """Turns of role and text from a whole training text."""
    bodies = F.slice(F.split(formatted, r"(?<!\\)" + START.replace("|", r"\|"), -1), 2, 2**30)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        name = unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))
        return F.struct(name.alias("role"), unescape(text).alias("text"))

    return F.transform(bodies, turn)


def trained_text(parts: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    own = F.zip_with(parts, loss, lambda p, m: unescape(F.substring(p, m.start + 1, m.chars)))
    return F.array_join(own, "")


def conversation_records(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One record per conversation, a struct of messages, from one row per turn, in turn order.

    Rows with the same turn number are ordered by role, then text; equal rows are all kept; a NULL number comes first.
    A conversation is one training text, so its turns are gathered in one row.
    """
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = F.array_sort(F.collect_list(F.struct(F.coalesce(F.col(turn).cast("long"), F.lit(-(2**63))).alias("turn"),
                                                 filled(role).alias("role"), filled(text).alias("content"))))
    grouped = rows.groupBy(F.col(key)).agg(turns.alias("turns"))
    messages = F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.content.alias("content")))
    return grouped.select(key, F.struct(messages.alias("messages")).alias("record"))


def formatted_conversations(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format conversations given as one row per turn: ``key``, ``layout``, ``turns``, ``parts`` and ``loss``."""
    return format_turns(canonical_turns(conversation_records(rows, key), "record")).drop("record")


def formatting_digest(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """What can be read back from formatted conversations, as counts and SHA-256 digests."""
    whole = chats.select(key, "parts", "loss", F.array_join("parts", "").alias("formatted"))
    back = whole.select(key, read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("parts"), F.col("loss")).alias("trained"),
                        F.length("formatted").alias("chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(key, F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained"), 256).alias("loss_sha256"),
                       F.col("chars").cast("long").alias("formatted_chars"))
