"""Conversations as training windows of bounded length, with the text to learn marked.

A conversation longer than the budget is cut between turns.  Every window opens
with the conversation's system turn and repeats the last turns before it, up to a
limited number of tokens, for context.  Repeated turns are never learned again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048  # tokens in a window
HISTORY = 256  # of them, at most so many for repeated turns
TURN_TOKENS = 8  # what the marks around a turn cost
# Up to four Latin letters, or any other letter, digit or sign: an estimate on the safe side that needs no vocabulary.
TOKEN = r"\p{IsLatin}{1,4}|[^\s\p{IsLatin}]"
END = "</turn>\n"


def _escape(text: Column) -> Column:
    """Put a backslash into whatever could be read as a turn's mark."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def _header(role: Column) -> Column:
    return F.concat(F.lit("<turn "), role, F.lit(">\n"))


def _loss_spans(turns: Column) -> Column:
    """Start and length, in characters, of each text to learn."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        body = state.at + F.length(_header(turn.role))
        size = F.length(turn.body)
        span = F.array(F.struct(body.alias("start"), size.alias("length")))
        return F.struct((body + size + len(END)).alias("at"), F.when(turn.learned, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state.spans)


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format conversations; one row for each window.

    Running sums of the turns' tokens place every turn: a window takes the turns
    that start within one stretch of tokens.  A stretch is shorter than the free
    budget by the conversation's longest turn, but at least half of it, and a turn
    longer than a stretch has a window to itself besides the repeated ones.  So no
    window exceeds the budget unless a single turn does; such a turn stays whole.

    Reads conv_id, turn, role and text, whatever other columns there are.  Turns
    with equal or null numbers follow by role and text, null numbers last; a null
    role or text is empty; rows without conv_id form one conversation; repeated
    rows are repeated turns.  An empty table gives no windows.

    Returns conv_id, window, n_repeated (turns at the start that earlier windows
    hold already), text, and loss (start and length of each text to learn).
    """
    read = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("plain_role"), F.url_encode(F.coalesce("role", F.lit(""))).alias("role"),
        _escape(F.coalesce("text", F.lit(""))).alias("body"),
    ).withColumn("tokens", (F.regexp_count("body", F.lit(TOKEN)) + TURN_TOKENS).cast("long"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "body")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = read.select(
        "*", F.row_number().over(in_order).alias("place"), (F.sum("tokens").over(so_far) - F.col("tokens")).alias("start")
    ).withColumn("is_system", (F.col("place") == 1) & (F.col("plain_role") == "system"))

    system = F.first(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(so_far)
    whole = Window.partitionBy("conv_id")
    free = budget - history - F.col("system")
    room = F.greatest(free - F.col("longest"), F.floor(free / 2), F.lit(1))
    stretches = placed.withColumns({"system": system, "longest": F.max("tokens").over(whole)}).withColumn("stretch", room)
    stretches = stretches.withColumn("of", F.floor(F.greatest(F.col("start") - F.col("system"), F.lit(0)) / F.col("stretch")))
    first_turn = F.col("start") <= F.col("system")
    opens = ~first_turn & ((F.col("of") != F.lag("of").over(in_order)) | (F.col("tokens") > F.col("stretch")))
    windows = stretches.withColumn("opens", opens).withColumn("window", F.sum(F.col("opens").cast("int")).over(so_far))

    soon = whole.orderBy("start").rangeBetween(1, history)
    later = F.when(
        F.col("is_system"), F.when(F.col("last") > 0, F.sequence(F.lit(1).cast("long"), F.col("last"))).otherwise(F.array().cast("array<long>"))
    ).otherwise(F.col("soon"))
    shown = (
        windows.withColumn("soon", F.collect_list(F.when(F.col("opens"), F.col("window"))).over(soon))
        .withColumn("last", F.max("window").over(whole))
        .select("conv_id", "place", "role", "plain_role", "body", F.explode(F.concat(F.array("window"), later)).alias("window"), F.col("window").alias("own"))
    )
    repeated = F.col("window") > F.col("own")
    learned = ~repeated & (F.col("plain_role") == "assistant")
    formatted = shown.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "body", learned.alias("learned")))).alias("turns"),
        F.count_if(repeated).cast("int").alias("n_repeated"),
    )
    text = F.array_join(F.transform("turns", lambda t: F.concat(_header(t.role), t.body, F.lit(END))), "")
    return formatted.select("conv_id", "window", "n_repeated", text.alias("text"), _loss_spans(F.col("turns")).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Each window's own turns (role, text) and learned texts, read back from its text."""
    marked = F.split("text", END)
    own = windows.withColumn("own", F.slice(marked, F.col("n_repeated") + 1, F.size(marked) - 1 - F.col("n_repeated")))
    turn = lambda x: F.struct(
        F.url_decode(F.regexp_extract(x, r"^<turn ([^>]*)>\n", 1)).alias("role"),
        _unescape(F.regexp_replace(x, r"^<turn [^>]*>\n", "")).alias("text"),
    )
    learned = F.transform("loss", lambda s: _unescape(F.substr("text", s.start + 1, s.length)))
    return own.select("conv_id", "window", F.transform("own", turn).alias("turns"), learned.alias("learned"), F.length("text").cast("long").alias("n_chars"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What each conversation's windows hold, to hold against the source: counts and digests.

    The turns' digest covers role, line break, text, line break of every turn;
    the loss digest covers every learned text, one after another.
    """
    own = read_windows(windows).select(
        "conv_id",
        F.struct(
            "window", F.size("turns").alias("n"), "n_chars", F.array_join("learned", "").alias("learned"),
            F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "").alias("turns"),
        ).alias("part"),
    )
    whole = own.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("part.n").alias("n_turns"), F.sum("part.n_chars").alias("formatted_chars"))
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(joined("turns"), 256).alias("turns_sha256"), F.length(joined("learned")).cast("long").alias("loss_chars"),
        F.sha2(joined("learned"), 256).alias("loss_sha256"), "formatted_chars",
    )
