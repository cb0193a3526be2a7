"""Chat transcripts as one text whose turns can be read back exactly.

A turn is ``<|role|>``, a line feed, its text and ``<|end|>`` with a line feed.
Each turn is rendered as it is and parsed again; where the parser does not
recover the turn, its text is escaped: every ``<`` and ``|`` with only
backslashes between them get one more backslash, which the parser takes away,
as it does with the backslash put before an escaped turn's role.
The whole transcript is parsed once more and must equal its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
HEADER_END = "|>\n"


def escape(text: Column) -> Column:
    """No ``<|`` and, in roles, no ``|>`` stays; reversible for every text."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\|\\(\\*)>", r"|$1>"), r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A leading backslash keeps a header from looking like the end marker or ending too early."""
    return F.concat(F.lit("\\"), escape(role))


def parse_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a transcript."""
    turns = F.split(formatted, r"<\|end\|>\n", -1)

    def parse(turn: Column) -> Column:
        at = F.position(F.lit(HEADER_END), turn)
        return F.struct(unescape(F.regexp_replace(F.substring(turn, F.lit(3), at - 3), r"^\\", "")).alias("role"),
                        unescape(F.substring(turn, at + len(HEADER_END), F.char_length(turn))).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), parse)


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit(HEADER_END), text, F.lit(END))


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """conv_id, n_turns, formatted and loss (start and length of each trained text in it).

    Rows are ordered by turn, then role and text. Null roles and texts count as
    empty, null turns come first, rows that repeat a turn stay as turns of their
    own. Positions count code points from 0. Other columns are not read.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    def safe(t: Column) -> Column:
        clean = parse_turns(_render(t["role"], t["text"])) == F.array(t)
        return F.struct(F.when(clean, t["role"]).otherwise(escape_role(t["role"])).alias("role"),
                        F.when(clean, t["text"]).otherwise(escape(t["text"])).alias("text"),
                        (t["role"] == trained_role).alias("trained"))

    safe_turns = talks.select("conv_id", source.alias("source")).select(
        "conv_id", "source", F.transform("source", safe).alias("safe"))
    rendered = safe_turns.select("conv_id", "source", "safe", F.array_join(
        F.transform("safe", lambda t: _render(t["role"], t["text"])), "").alias("formatted"))

    def mark(state: Column, t: Column) -> Column:
        start = state["at"] + F.char_length(t["role"]) + 2 + len(HEADER_END)
        span = F.struct(start.alias("start"), F.char_length(t["text"]).alias("length"))
        return F.struct((start + F.char_length(t["text"]) + len(END)).alias("at"),
                        F.when(t["trained"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.from_json(F.lit("[]"), "array<struct<start:int,length:int>>")
    loss = F.aggregate("safe", F.struct(F.lit(0).alias("at"), none.alias("spans")), mark, lambda s: s["spans"])
    kept = F.when(parse_turns(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(
        F.raise_error(F.lit("a transcript does not parse back to its turns")))
    return rendered.select("conv_id", F.size("source").cast("long").alias("n_turns"), kept.alias("formatted"),
                           loss.alias("loss"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the trained texts, read from the formatted transcripts."""
    trained = F.array_join(F.transform("loss", lambda s: unescape(
        F.substring("formatted", s["start"] + 1, s["length"]))), "")
    parsed = formatted.select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"), trained.alias("trained"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
