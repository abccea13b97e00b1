"""Format conversations of typed parts as training text, and read them back.

A turn's content is a list of parts: text, or an image, an audio clip or a
document that is attached by reference. Text goes into the formatted string as
it is; each attachment becomes a placeholder with its number, and a list of
attachments records what the placeholders stand for and how many tokens each
expands to.

``<|turn:ROLE|>`` begins a turn and ``<|end|>`` ends it; ``<|image:N|>`` and its
like stand for attachments. Inside texts and roles, every ``<|`` is written with
a backslash between its two characters (and one more where there are some
already), so no text can pass for a mark, and reading takes the backslash out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

LEARNED_ROLE = "assistant"
ATTACHMENTS = ("image", "audio", "document")
PART = "struct<type: string, text: string, ref: string, tokens: bigint>"

_END = "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role may not end its mark either."""
    return F.regexp_replace(escape(role), r"\|(\\*)>", r"|$1\\>")


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"\|(\\*)\\>", r"|$1>"))


def text_part(text: Column) -> Column:
    """Plain text as a turn's only part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).cast("bigint").alias("tokens")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, attachments, expanded_tokens``.

    ``turns`` has ``conv_id, turn, role`` and ``parts`` (``array<PART>``). Turns
    stand in the order of ``turn``, equal ones by role and content. The loss
    mask covers the content of the assistant's turns: ``loss_spans`` lists the
    first character (from 1) and length of each. ``attachments`` lists
    ``number, type, ref, tokens`` in the order of the placeholders, and
    ``expanded_tokens`` sums their tokens. A null text or role is empty, and
    so is a turn without parts; a part of unknown type is an error.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    turns = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts")).alias("t"))
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    attached = F.filter(F.flatten(F.col("turns.parts")), lambda p: p["type"] != "text")
    rows = rows.withColumn("attachments", F.transform(attached, lambda p, i: F.struct((i + 1).alias("number"), p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens"))))

    def visit(part: Column, number: Column) -> Column:
        """A part's place in the formatted text."""
        mark = F.concat(F.lit("<|"), part["type"], F.lit(":"), number.cast("string"), F.lit("|>"))
        known = F.when(part["type"].isin(*ATTACHMENTS), mark).otherwise(F.raise_error(F.concat(F.lit("unknown part type: "), F.coalesce(part["type"], F.lit("null")))))
        return F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(known)

    # Attachments before each turn, as running sums over the turns.
    n_attached = lambda parts: F.size(F.filter(parts, lambda p: p["type"] != "text"))
    zero = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("before"))
    before = F.aggregate("turns", zero, lambda acc, t: F.struct((acc["sum"] + n_attached(t["parts"])).alias("sum"), F.concat(acc["before"], F.array(acc["sum"])).alias("before")), lambda acc: acc["before"])
    rows = rows.withColumn("before", F.when(F.size("attachments") > 0, before))

    def content(turn: Column, i: Column) -> Column:
        own = turn["parts"]
        number = lambda j: F.coalesce(F.element_at("before", i + 1), F.lit(0)) + n_attached(F.slice(own, 1, j + 1))
        return F.array_join(F.transform(own, lambda p, j: visit(p, number(j))), "")

    pieces = F.transform("turns", lambda t, i: F.struct(
        F.concat(F.lit("<|turn:"), _escape_role(t["role"]), F.lit("|>")).alias("head"), content(t, i).alias("content"), (t["role"] == LEARNED_ROLE).alias("learned")))
    rows = rows.withColumn("pieces", pieces)
    formatted = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["content"], F.lit(_END))), "")
    sizes = F.transform("pieces", lambda p: F.struct(F.length(p["head"]).cast("long").alias("head"), F.length(p["content"]).cast("long").alias("content"), p["learned"].alias("learned")))
    return rows.select("conv_id", formatted.alias("formatted"), _spans(sizes).alias("loss_spans"), "attachments",
                       F.aggregate("attachments", F.lit(0).cast("long"), lambda s, a: s + F.coalesce(a["tokens"], F.lit(0))).alias("expanded_tokens"))


def _spans(sizes: Column) -> Column:
    """First character and length of the learned contents."""
    start = F.struct(F.lit(1).cast("long").alias("at"), F.array().cast("array<struct<start: bigint, length: bigint>>").alias("spans"))

    def add(acc: Column, size: Column) -> Column:
        span = F.array(F.struct((acc["at"] + size["head"]).alias("start"), size["content"].alias("length")))
        return F.struct((acc["at"] + size["head"] + size["content"] + len(_END)).alias("at"), F.when(size["learned"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(sizes, start, add, lambda acc: acc["spans"])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns in ``formatted``: ``conv_id, turns`` (``role, text``) ``, learned`` (the texts under the loss mask).

    Placeholders stay in the texts.
    """
    turns = F.transform(
        F.filter(F.split("formatted", r"<\|end\|>"), lambda t: t != ""),
        lambda t: F.struct(_unescape_role(F.regexp_extract(t, r"(?s)^<\|turn:(.*?)\|>", 1)).alias("role"), unescape(F.regexp_replace(t, r"(?s)^<\|turn:.*?\|>", "")).alias("text")),
    )
    learned = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"].cast("int"), s["length"].cast("int"))))
    return formatted.select("conv_id", turns.alias("turns"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format text-only conversations (``conv_id, turn, role, text``), read them back and sum up what was read.

    Returns ``conv_id, n_turns, turns_sha256`` (role and text of every turn,
    each with a newline) ``, loss_chars, loss_sha256`` (all text under the loss
    mask) ``, formatted_chars``.
    """
    read = read_conversations(format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
