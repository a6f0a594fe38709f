"""Format conversations as training windows of a bounded number of tokens.

Sums of turn tokens from a conversation's start decide which turns share a
window, so windows always hold whole turns.  The system turn opens every
window, the last few turns before a window are repeated as context, and only
text that an assistant says for the first time counts for the loss.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the opening bracket of strings that chat templates use as marks.
MARKS = r"(?=\|im_(?:start|sep|end)\|>|/?s>|/?INST\]|/?SYS>>|\|endoftext\|>)"
#: Words, numbers and signs: the pieces that vocabularies split text into first.
PIECE = r"\p{L}+|\p{N}{1,3}|[^\s\p{L}\p{N}]+"
MARK_TOKENS = 4


def escape(text: Column) -> Column:
    """Put one more backslash after the bracket of every template mark in a text."""
    return F.regexp_replace(text, rf"([<\[])(\\*){MARKS}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){MARKS}", "$1$2")


def chat_windows(conversations: DataFrame, budget: int = 1024, history: int = 128) -> DataFrame:
    """One row per window: conv_id, window, text, repeated_turns, n_tokens, loss.

    Reads conv_id, turn, role and text.  Windows hold at most ``budget`` tokens
    with the system turn and at most ``history`` tokens of the turns before,
    unless one turn alone exceeds that: it gets a window of its own.
    repeated_turns says how many turns at a window's start an earlier one has
    too; loss has the start and length, in characters of the window's text, of
    each assistant text that is new.  Null roles and texts count as empty; turns
    with the same number are ordered by role, then text, and repeated rows are
    turns of their own.  Rows without conv_id form one conversation.
    """
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    turns = turns.withColumn("tokens", F.regexp_count("text", F.lit(PIECE)) + MARK_TOKENS).withColumn("place", F.row_number().over(order))
    turns = turns.withColumn("system", (F.col("place") == 1) & (F.col("role") == "system"))
    counted = F.when(F.col("system"), 0).otherwise(F.col("tokens"))
    system_tokens = F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(whole)
    # Turns that start in the same stretch of half the room fit in one window, if none is longer than the other half.
    turns = turns.withColumn("start", F.coalesce(F.sum(counted).over(before), F.lit(0)))
    turns = turns.withColumn("half", F.greatest(F.floor((budget - history - system_tokens) / 2), F.lit(1)))
    turns = turns.withColumn("long", ~F.col("system") & (F.col("tokens") > F.col("half")))
    longs = F.coalesce(F.sum(F.col("long").cast("int")).over(before), F.lit(0))
    turns = turns.withColumn("key", F.struct(F.floor(F.col("start") / F.col("half")), longs, "long"))
    follows = F.lag("key").over(order).isNull() | F.coalesce(F.lag("system").over(order), F.lit(False))
    changed = F.when(follows, 0).when(F.lag("key").over(order) == F.col("key"), 0).otherwise(1)
    turns = turns.withColumn("changed", changed).withColumn("window", F.sum("changed").over(order))
    turns = turns.withColumn("last", F.max("window").over(whole))
    turns = turns.withColumn("end", F.max(F.col("start") + counted).over(Window.partitionBy("conv_id", "window")))
    again = (F.col("end") - F.col("start") <= history) & (F.col("window") < F.col("last"))
    windows = (
        F.when(F.col("system"), F.sequence(F.lit(0).cast("long"), "last"))
        .when(again, F.array(F.col("window"), F.col("window") + 1))
        .otherwise(F.array("window"))
    )
    placed = turns.select("*", F.explode(windows).alias("at")).withColumn("repeated", F.col("at") > F.col("window"))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE))
    part = F.struct(
        "place", "repeated", "tokens", F.length(head).alias("head"), F.concat(head, escape(F.col("text")), F.lit(END)).alias("text"),
        (~F.col("repeated") & (F.col("role") == "assistant")).alias("target"),
    )
    parts = placed.groupBy("conv_id", F.col("at").alias("window")).agg(F.sort_array(F.collect_list(part)).alias("parts"))

    def span(p: Column, i: Column) -> Column:
        start = F.aggregate(F.slice("parts", F.lit(1), i), F.lit(0), lambda total, q: total + F.length(q["text"]))
        return F.struct(
            (start + p["head"]).alias("start"), (F.length(p["text"]) - p["head"] - len(END)).alias("length"), p["target"].alias("target")
        )

    loss = F.transform(F.filter(F.transform("parts", span), lambda s: s["target"]), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))
    return parts.select(
        "conv_id",
        "window",
        F.array_join(F.col("parts.text"), "").alias("text"),
        F.size(F.filter("parts", lambda p: p["repeated"])).alias("repeated_turns"),
        F.aggregate("parts", F.lit(0), lambda total, p: total + p["tokens"]).alias("n_tokens"),
        loss.alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read windows back: conv_id, window, turns (role and text of each new turn), targets (texts under the loss)."""
    marked = F.split("text", F.lit(r"<\|im_end\|>"), -1)
    new = F.slice(marked, F.col("repeated_turns") + 1, F.size(marked) - 1 - F.col("repeated_turns"))

    def turn(piece: Column) -> Column:
        at = F.locate(MIDDLE, piece)
        role = piece.substr(F.lit(len(START) + 1), at - len(START) - 1)
        return F.struct(unescape(role).alias("role"), unescape(piece.substr(at + len(MIDDLE), F.length(piece))).alias("text"))

    targets = F.transform("loss", lambda s: unescape(F.col("text").substr(s["start"] + 1, s["length"])))
    return windows.select("conv_id", "window", F.transform(new, turn).alias("turns"), targets.alias("targets"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their text.

    conv_id, n_turns, turns_sha256 (of role, line end, text, line end of each
    turn), loss_chars, loss_sha256 (of all target texts), formatted_chars.
    """
    read = read_windows(windows.withColumn("window", F.struct("window", F.length("text").alias("chars"))))
    rows = read.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("window", "turns", "targets"))).alias("rows"))
    turns, targets = F.flatten("rows.turns"), F.array_join(F.flatten("rows.targets"), "")
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"),
        F.sha2(targets, 256).alias("loss_sha256"),
        F.aggregate("rows", F.lit(0).cast("long"), lambda total, r: total + r["window"]["chars"]).alias("formatted_chars"),
    )
