"""Formatting conversations so that they can be read back exactly.

A formatted conversation is a run of turns, each ``<s>role``, a line break, the
text, ``</s>`` and a line break. Text that holds such a mark itself would end
its turn too early, for the parser as for a tokenizer that knows the marks: both
take every ``<s>`` and ``</s>`` as one, wherever it stands. So every turn is
rendered as it is and parsed again; where the parser doesn't return the same
turn, its marks are escaped with a backslash, which the parser takes away.
Everything runs as built-in SQL functions.

The loss mask of a conversation lists the characters to learn from: the texts
of the assistant, without marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
TURN_END = f"{CLOSE}\n"
#: Where a turn ends: at any closing mark, and before an opening mark without one.
TURN_BREAK = rf"{CLOSE}\n?|(?<!{CLOSE})(?<!{CLOSE}\n)(?={OPEN})"
#: A mark with any number of backslashes after "<", as escaping makes them.
MARK = r"<(\\*/?s>)"
ESCAPED_MARK = r"<\\(\\*/?s>)"


def escape(text: Column) -> Column:
    """Add a backslash to every mark: ``</s>`` becomes ``<\\/s>``."""
    return F.regexp_replace(text, MARK, r"<\\$1")


def unescape(text: Column) -> Column:
    """Take one backslash from every escaped mark."""
    return F.regexp_replace(text, ESCAPED_MARK, "<$1")


def escape_role(role: Column) -> Column:
    """Roles are one line without marks: %, < and line breaks become codes."""
    for character, code in (("%", "%25"), ("<", "%3C"), ("\n", "%0A")):
        role = F.replace(role, F.lit(character), F.lit(code))
    return role


def unescape_role(role: Column) -> Column:
    for character, code in (("\n", "%0A"), ("<", "%3C"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(character))
    return role


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), escape_role(role), F.lit("\n"), text, F.lit(TURN_END))


def parse_turn(turn: Column) -> Column:
    """Role and text of one rendered turn without its end mark."""
    head = F.substring_index(turn, "\n", 1)
    return F.struct(
        unescape_role(F.substring(head, len(OPEN) + 1, 1 << 30)).alias("role"),
        unescape(F.substring(turn, F.char_length(head) + 2, F.char_length(turn))).alias("text"))


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    turns = F.split(formatted, TURN_BREAK)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), parse_turn)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text",
                         learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_mask``.

    ``loss_mask`` is an array of (start, length) in characters of ``formatted``,
    one for each turn of the role ``learn_from``, in order. Rows are ordered by
    turn, ties by role and text, null turns first; repeated rows are turns of
    their own. A null role or text is an empty one, and rows with a null
    conversation form one conversation. No rows give an empty result; other
    columns are left out.
    """
    rows = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Parse each turn as rendered, and escape those that don't come back the same.
    plain = render_turn(F.col("role"), F.col("text"))
    again = parse_conversation(plain)
    same = again == F.array(F.struct("role", "text"))
    safe = F.when(same, F.col("text")).otherwise(escape(F.col("text")))
    rendered = rows.withColumn("safe", safe) \
        .withColumn("rendered", render_turn(F.col("role"), F.col("safe")))

    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = rendered.withColumn(
        "at", F.coalesce(F.sum(F.char_length("rendered")).over(before), F.lit(0)))
    start = F.col("at") + F.char_length("rendered") - F.char_length("safe") - len(TURN_END)
    parts = F.sort_array(F.collect_list(F.struct(
        "at", "rendered", (F.col("role") == learn_from).alias("learn"),
        start.alias("start"), F.char_length("safe").alias("length"))))
    return placed.groupBy("conv_id").agg(parts.alias("parts")).select(
        "conv_id",
        F.array_join(F.col("parts.rendered"), "").alias("formatted"),
        F.transform(F.filter("parts", lambda part: part.learn), lambda part: F.struct(
            part.start.cast("int").alias("start"), part.length.alias("length")))
        .alias("loss_mask"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Counts and digests of what a reader gets back from formatted conversations."""
    formatted = format_conversations(turns)
    read = formatted.withColumn("turns", parse_conversation(F.col("formatted"))).withColumn(
        "learned", F.array_join(F.transform("loss_mask", lambda span: unescape(
            F.substring(F.col("formatted"), span.start + 1, span.length))), ""))
    turn_text = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"),
                                                           turn.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_text, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
