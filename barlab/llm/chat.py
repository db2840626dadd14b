"""Chat formatting that can be read back exactly.

A conversation becomes one string in which control strings mark the turns. A
deterministic parser reads the string again; where the turns it finds differ
from the source, the texts that caused it are escaped, which settles it: an
escaped text holds no control string, and the parser removes exactly what the
escape added. Everything is a Spark SQL expression.

Grammar: ``user = [INST]text[/INST]``, ``assistant = <s>text</s>``,
``system = [SYS]text[/SYS]``, any other role ``[ROLE]role[TURN]text[/TURN]``.
A text that holds a control string gets a backslash after its first bracket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlab.llm.common import let

#: Opening and closing control strings by role.
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("[SYS]", "[/SYS]")}
_NAMES = r"(?:/?INST\]|/?s>|/?SYS\]|ROLE\]|/?TURN\])"
#: A control string, whole or already escaped.
CONTROL = rf"([<\[])(\\*{_NAMES})"
ESCAPED = rf"([<\[])\\(\\*{_NAMES})"
#: One turn of a formatted conversation.
TURN = r"(?s)\[INST\].*?\[/INST\]|<s>.*?</s>|\[SYS\].*?\[/SYS\]|\[ROLE\].*?\[TURN\].*?\[/TURN\]"


def escape(text: Column) -> Column:
    """The text with every control string made harmless."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given; a text without escaped control strings stays as it is."""
    return F.regexp_replace(text, ESCAPED, "$1$2")


def _render(role: Column, text: Column) -> Column:
    out = F.concat(F.lit("[ROLE]"), escape(role), F.lit("[TURN]"), text, F.lit("[/TURN]"))
    for name, (start, end) in MARKS.items():
        out = F.when(role == name, F.concat(F.lit(start), text, F.lit(end))).otherwise(out)
    return out


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of structs ``role, text``."""

    def read(turn: Column) -> Column:
        other = F.substring_index(turn, "[TURN]", 1)
        body = turn.substr(F.length(other) + 7, F.length(turn) - F.length(other) - 13)
        out = F.struct(unescape(other.substr(F.lit(7), F.length(other))).alias("role"), unescape(body).alias("text"))
        for name, (start, end) in MARKS.items():
            inner = turn.substr(F.lit(len(start) + 1), F.length(turn) - len(start) - len(end))
            out = F.when(turn.startswith(start), F.struct(F.lit(name).alias("role"), unescape(inner).alias("text"))).otherwise(out)
        return out

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), read)


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: ``formatted``, the spans ``loss`` trains on, ``escaped`` turns and ``exact``.

    ``loss`` holds the start (from 0) and length in code points of each
    assistant text inside ``formatted``. ``exact`` says that the parser finds the
    source's turns again. A null role or text counts as empty. Rows that share a
    turn number follow by role and text, and repeated rows are turns of their
    own. Rows with a null conversation form one. An empty table gives no rows.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(order).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    source = F.array(F.struct("role", "text"))
    plain = rows.withColumn("exact", parse(_render(F.col("role"), F.col("text"))) == source)
    body = F.when(F.col("exact"), F.col("text")).otherwise(escape(F.col("text")))
    shown = plain.withColumn("body", body).withColumn("shown", _render(F.col("role"), F.col("body")))
    by_turn = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    before = by_turn.rowsBetween(Window.unboundedPreceding, -1)
    placed = shown.withColumn("at", F.row_number().over(by_turn)).withColumn(
        "start", F.coalesce(F.sum(F.length("shown")).over(before), F.lit(0)) + len(MARKS["assistant"][0]))
    grouped = placed.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("at", "role", "text", "shown", "start", F.length("body").alias("length")))).alias("turns"),
        F.count_if(~F.col("exact")).alias("escaped"))
    return grouped.select(
        F.col("conversation").alias(conversation), F.array_join(F.col("turns.shown"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == "assistant"),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"),
        "escaped", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"),
    ).withColumn("exact", let(parse(F.col("formatted")), lambda t: t == F.col("source"))).drop("source")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads their turns and loss text back from the formatted strings."""
    out = format_conversations(turns).withColumn("turns", parse(F.col("formatted")))
    masked = F.transform("loss", lambda s: unescape(F.col("formatted").substr((s["start"] + 1).cast("int"), s["length"].cast("int"))))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.withColumn("masked", F.array_join(masked, "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"), F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "escaped", "exact")
