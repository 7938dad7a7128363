r"""Chat conversations as one training text each, with typed content parts.

A turn's content is a list of parts: text, or an image, sound or document held
elsewhere.  Parts are flattened in order: text as it is, everything else as a
placeholder, with its reference and the tokens that it will expand to kept
beside the text in the same order.

Turns are marked by control strings.  Such strings inside a text are escaped:
every ``<|`` gets a backslash in between (``<\|``), and where backslashes stand
there already, one more.  Reading back takes one away, so nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# A part has a type, its text or where its content lies, and the sizes its tokens follow from.
PART = ("struct<type:string, text:string, uri:string, width:int, height:int, "
        "seconds:double, pages:int>")
# Pixels at the side of an image patch, sound tokens a second, and tokens a document page.
PATCH, SOUND_RATE, PAGE_TOKENS = 28, 25, 1024


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _role_written(role: Column) -> Column:
    """Role on one line: line ends and per cent signs by their codes."""
    role = F.replace(F.coalesce(role, F.lit("")), F.lit("%"), F.lit("%25"))
    return escaped(F.replace(role, F.lit("\n"), F.lit("%0A")))


def _role_read(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_part(text: Column) -> Column:
    """A turn's content made of a single text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast(
        "array<struct<type:string, text:string>>")


def _field(part: Column, fields: set[str], name: str, kind: str) -> Column:
    return part[name] if name in fields else F.lit(None).cast(kind)


def expanded_tokens(part: Column, fields: set[str]) -> Column:
    """Tokens that an attachment takes in the model's input; 0 where its size is unknown."""
    width, height = (F.ceil(_field(part, fields, n, "int") / PATCH) for n in ("width", "height"))
    tokens = (F.when(part["type"] == "image", width * height)
              .when(part["type"] == "audio", F.ceil(_field(part, fields, "seconds", "double") * SOUND_RATE))
              .when(part["type"] == "document", _field(part, fields, "pages", "int") * PAGE_TOKENS))
    return F.coalesce(tokens.cast("long"), F.lit(0).cast("long"))


def _flattened(parts: Column) -> Column:
    """Texts escaped and attachments as placeholders named by their type, in order."""
    return F.array_join(F.transform(parts, lambda p: F.when(
        p["type"] == "text", escaped(F.coalesce(p["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), F.regexp_replace(F.coalesce(p["type"], F.lit("file")), r"\W", "_"), F.lit("|>")))), "")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                         role: str = "role", content: str = "content") -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``loss`` and ``attachments``.

    ``content`` is an array of parts (see ``PART``; fields that no part needs
    may be missing).  ``loss`` lists the ``start`` and ``length`` (characters)
    of the assistant's texts, on which a model is trained; ``attachments``
    lists ``type``, ``uri`` and ``tokens`` in the order of the placeholders.

    Turns with equal order numbers stand in order of role and text, repeated
    ones are kept.  Null roles, contents and texts count as empty, null ids
    form one conversation.  An empty table gives no rows.
    """
    fields = set(turns.schema[content].dataType.elementType.names)
    rows = turns.select(F.col(conversation).alias("id"), F.col(order).alias("n"), F.col(role).alias("role"),
                        F.coalesce(F.col(content), F.array().cast(turns.schema[content].dataType)).alias("parts"))
    written = rows.select(
        "id", "n", "role", _flattened(F.col("parts")).alias("body"),
        F.concat(F.lit(START), _role_written(F.col("role")), F.lit("\n")).alias("head"),
        F.transform(F.filter("parts", lambda p: ~p["type"].eqNullSafe("text")), lambda p: F.struct(
            p["type"].alias("type"), _field(p, fields, "uri", "string").alias("uri"),
            expanded_tokens(p, fields).alias("tokens"))).alias("files"))
    before = Window.partitionBy("id").orderBy("n", "role", "body", "files")
    length = F.length("head") + F.length("body") + len(END)
    placed = written.select(
        "id", F.row_number().over(before).alias("k"), "head", "body", "files",
        (F.sum(length).over(before.rowsBetween(Window.unboundedPreceding, 0)) - len(END)
         - F.length("body")).alias("start"), F.col("role").eqNullSafe("assistant").alias("learned"))
    joined = placed.groupBy("id").agg(F.array_sort(F.collect_list(
        F.struct("k", "head", "body", "files", "start", "learned"))).alias("turns"))
    return joined.select(
        F.col("id").alias(conversation),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(
            t["start"].alias("start"), F.length(t["body"]).alias("length"))).alias("loss"),
        F.flatten(F.transform("turns", lambda t: t["files"])).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Array of ``role`` and ``text`` per turn, read back from a formatted conversation."""
    parts = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda t: F.struct(
        _role_read(F.substring_index(t, "\n", 1)).alias("role"),
        unescaped(F.substring(t, F.length(F.substring_index(t, "\n", 1)) + 2,
                              F.length(t) - F.length(F.substring_index(t, "\n", 1)) - 1 - len(END))).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, put together in order."""
    return F.array_join(F.transform(loss, lambda s: unescaped(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats plain conversations (``conv_id, turn, role, text``) and sums up what reads back.

    Returns ``n_turns``, ``turns_sha256`` (role and text of each turn, a line
    end after both), ``loss_chars`` and ``loss_sha256`` (text under the loss
    mask) and ``formatted_chars`` of each conversation.
    """
    rows = turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("content"))
    found = format_conversations(rows).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        read_loss(F.col("formatted"), F.col("loss")).alias("learned"), F.length("formatted").alias("chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(lines, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                        F.sha2("learned", 256).alias("loss_sha256"), F.col("chars").cast("long").alias("formatted_chars"))
