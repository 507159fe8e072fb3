"""Format conversations as training windows of a limited size, with marks around each turn and a loss mask."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens that a window holds, and how many of them may repeat turns that came before it.
BUDGET, HISTORY = 2048, 512


def escape(text: Column) -> Column:
    """`text` without `<|`: a backslash is put between the two, after any that stand there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """`role` on one line and without `<|`."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def most_tokens(role: Column, text: Column) -> Column:
    """As many tokens as a turn can have: one for each byte, and four for its marks and line ends."""
    return F.octet_length(escape_role(role)).cast("long") + F.octet_length(escape(text)) + 4


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: Callable[[Column, Column], Column] = most_tokens) -> DataFrame:
    """One row for each window: `conv_id`, `window`, `formatted`, `n_context`, `n_turns` and `loss_spans`.

    A conversation is ordered by `turn`, then role and text. The running sum of its tokens is cut into cells of the size
    that the system turn and the repeated history leave of `budget`. The turns that lie within one cell form a window,
    and so does each turn that crosses into the next cell; turns are never cut, so only a turn (or a system turn) that is
    larger than its share makes a window exceed the budget. Ahead of its new turns a window repeats the first
    system turn and those earlier turns that begin at most `history` tokens before. `n_context` turns are such
    repetitions, and `n_turns` are new. `loss_spans` has the start (from 1) and length, in characters of `formatted`, of
    the texts of new assistant turns; every assistant text is under the mask in exactly one window.

    `tokens` gives the number of tokens in a turn from its role and text. By default it is a bound that no byte-level
    vocabulary exceeds, so windows hold fewer tokens than the budget; pass a column of exact counts to fill them.

    Null roles and texts count as empty, null turns come first, repeated rows are turns of their own, and rows with a null
    `conv_id` form one conversation. An empty table gives an empty result. Other columns play no part.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("tokens", tokens(F.col("role"), F.col("text")))
    talk = Window.partitionBy("conv_id")
    in_order = talk.orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("seq", F.row_number().over(talk.orderBy("turn", "role", "text")))
    turns = turns.withColumn("system", F.min(F.when(F.col("role") == "system", F.col("seq"))).over(talk)).withColumn(
        "is_system", F.coalesce(F.col("seq") == F.col("system"), F.lit(False))
    )
    turns = turns.withColumn("cell", F.max(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(talk))
    turns = turns.withColumn("cell", F.greatest(F.lit(budget - history) - F.col("cell"), F.lit(max(1, (budget - history) // 4))))
    new = F.when(F.col("is_system"), 0).otherwise(F.col("tokens"))
    turns = turns.withColumn("until", F.sum(new).over(in_order)).withColumn("since", F.col("until") - new)
    crosses = F.expr("since < until AND since div cell < (until - 1) div cell").cast("long")
    turns = turns.withColumn("window", F.expr("2 * (since div cell)") + crosses)
    turns = turns.withColumn("opens", F.coalesce(F.lag("window").over(talk.orderBy("seq")) != F.col("window"), F.lit(True)))
    soon = talk.orderBy("since").rangeBetween(1, history)
    again = F.when(F.col("is_system"), F.sequence(F.lit(0).cast("long"), F.max("window").over(talk))).otherwise(
        F.collect_set(F.when(F.col("opens"), F.col("window"))).over(soon)
    )
    turns = turns.withColumn("again", again)
    own = F.array(F.struct(F.col("window"), F.lit(False).alias("repeated")))
    others = F.transform(F.array_except("again", F.array("window")), lambda w: F.struct(w.alias("window"), F.lit(True).alias("repeated")))
    placed = turns.select(
        "conv_id", F.explode(F.concat(own, others)).alias("at"), "seq", "role", "text", "is_system"
    ).select("conv_id", "at.*", F.struct(~(F.col("is_system") & F.col("at.repeated")), "seq").alias("place"), "role", "text")

    placed = placed.withColumn("head", F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"))).withColumn("text", escape(F.col("text")))
    placed = placed.withColumn("piece", F.concat("head", "text", F.lit(END)))
    before = Window.partitionBy("conv_id", "window").orderBy("place")
    placed = placed.withColumn("from", F.sum(F.length("piece")).over(before) - F.length("piece"))
    learnt = F.when((F.col("role") == "assistant") & ~F.col("repeated"), F.struct((F.col("from") + F.length("head") + 1).alias("start"), F.length("text").alias("length")))
    windows = placed.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "piece"))), lambda t: t["piece"]), "").alias("formatted"),
        F.count_if("repeated").alias("n_context"),
        F.count_if(~F.col("repeated")).alias("n_turns"),
        F.sort_array(F.collect_list(learnt)).alias("loss_spans"),
    )
    return windows.where("n_turns > 0")


def read_back(windows: DataFrame) -> DataFrame:
    """The new turns of each window, read from its formatted text: `turns` (role and text) and `learnt` texts."""
    pieces = F.split("formatted", r"<\|im_end\|>\n")
    new = F.slice(pieces, F.col("n_context").cast("int") + 1, F.col("n_turns").cast("int"))
    turns = F.transform(
        new,
        lambda p: F.struct(
            unescape_role(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
            unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text"),
        ),
    )
    learnt = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"].cast("int"), s["length"])))
    return windows.select("conv_id", "window", F.length("formatted").alias("chars"), turns.alias("turns"), learnt.alias("learnt"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold together, to compare with its rows.

    `turns_sha256` is of role, line end, text and line end of every turn; `loss_chars` and `loss_sha256` are of all text
    under the loss mask; `formatted_chars` counts repeated turns too.
    """
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read_back(windows).select("conv_id", "chars", F.size("turns").alias("n"), F.struct("window", told.alias("told"), F.array_join("learnt", "").alias("learnt")).alias("part"))
    joined = lambda field: F.array_join(F.transform("parts", lambda p: p[field]), "")
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").cast("long").alias("formatted_chars"))
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(joined("told"), 256).alias("turns_sha256"),
        F.length(joined("learnt")).cast("long").alias("loss_chars"),
        F.sha2(joined("learnt"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
