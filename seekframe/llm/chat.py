"""Format conversations as training windows of a bounded number of tokens.

A turn is written ``<|turn|>role<|text|>text<|end|>``.  Where a role or text
holds a control string itself, a backslash is put after the string's first
character (one more if there are some already), which :func:`unescape` undoes,
so no text can open or close a turn.

Running sums of the turns' tokens choose windows of whole turns.  Each window
after the first starts with the conversation's system turn and as many of the
turns before it as fit the history budget.  Loss spans mark the assistant
texts a window holds for the first time, so every target is learnt once.

Everything runs in Spark's SQL functions.  A long conversation is cut into parts
of equal numbers of tokens, so no task holds it whole; a part also gets the
turns before it that its first window may repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: The place after the first character of a control string, of this template or a common other one: each starts with < or [ and has neither inside.
INSIDE = r"(?<=[<\[])(?=\\*(?:\|(?:turn|text|end|im_start|im_end|endoftext|startoftext)\|>|/?s>|/?INST\]))"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Turn numbers whose tokens are added up together, and how many budgets of tokens make a part of a conversation.
GROUP, PART_BUDGETS = 256, 32

PLAIN_TURN = "struct<turn: bigint, role: string, text: string, tokens: bigint>"
WINDOW = f"struct<repeated: array<{PLAIN_TURN}>, own: array<{PLAIN_TURN}>, used: bigint>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, INSIDE, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<=[<\[])\\" + INSIDE.removeprefix(r"(?<=[<\[])"), "")


def token_estimate(text: Column) -> Column:
    """Words, numbers and marks in a text."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]")).cast("bigint")


def placed_turns(rows: DataFrame, part_tokens: int, history: int) -> DataFrame:
    """``rows`` with ``to``, the part of its conversation a turn belongs to
    (``own``), by how many tokens come before it, and perhaps the next part,
    whose first window may repeat it.

    Tokens are added up for groups of turn numbers first, so no task sorts a
    long conversation whole."""
    rows = rows.withColumn("group", F.coalesce(F.floor(F.col("turn") / GROUP), F.lit(-(1 << 60))))
    earlier = Window.partitionBy("conv_id").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("conv_id", "group").agg(F.sum("turn_data.tokens").alias("tokens"))
    groups = groups.select(F.col("conv_id").alias("of"), F.col("group").alias("at"), F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("conv_id", "group").orderBy("turn_data").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("turn_data.tokens").over(inside), F.lit(0))
    known = rows.join(groups, rows["conv_id"].eqNullSafe(groups["of"]) & (rows["group"] == groups["at"])).withColumn("start", start)
    part = F.floor(F.col("start") / part_tokens)
    to = lambda part, own: F.struct(part.alias("part"), F.lit(own).alias("own"))
    both = F.when(F.col("start") >= (part + 1) * part_tokens - history, F.array(to(part, True), to(part + 1, False))).otherwise(F.array(to(part, True)))
    return known.select("conv_id", "turn_data", F.explode(both).alias("to"))


def format_conversations(turns: DataFrame, *, budget: int = 2048, history: int = 256, tokens: Column | None = None) -> DataFrame:
    """Windows of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``; ``place``, by which a conversation's windows sort;
    ``text``; ``repeated``, how many turns at its start were in earlier windows;
    ``loss``, the spans (``start``, ``end``) of code points to learn.

    A window holds at most ``budget`` tokens, repeated turns included, unless
    one turn (with the system turn) is longer: turns are never cut.  Up to
    ``history`` tokens are turns of before, as many as fit.  Tokens are those of
    ``tokens``, a column over ``text``, or else estimated; a turn counts as one at least.

    Every row of ``turns`` is written: a null role or text as an empty one,
    turns with the same number by role and text, those without a number first.
    Other columns are ignored; an empty table gives no windows.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counted = F.greatest(F.lit(1), token_estimate(F.col("text")) if tokens is None else tokens)
    rows = rows.withColumn("turn_data", F.struct("turn", "role", "text", counted.alias("tokens")).cast(PLAIN_TURN))
    filed = placed_turns(rows, PART_BUDGETS * budget, history)
    groups = filed.groupBy("conv_id", F.col("to.part").alias("part")).agg(F.array_sort(F.collect_list(F.struct("turn_data", F.col("to.own").alias("own")))).alias("turns"), F.bool_or("to.own").alias("any"))
    system = rows.where("role = 'system'").groupBy("conv_id").agg(F.min("turn_data").alias("system"))
    groups = groups.where("any").join(system, "conv_id", "left")
    room = F.greatest(F.lit(1), budget - history - F.coalesce("system.tokens", F.lit(0)))

    def recent(done: Column) -> Column:
        """The last turns so far that fit the history budget."""
        near = F.concat(done["window"]["repeated"], done["window"]["own"])
        start = F.struct(F.array().cast(f"array<{PLAIN_TURN}>").alias("kept"), F.lit(0).cast("bigint").alias("tokens"))
        return F.aggregate(F.reverse(near), start, lambda a, t: F.struct(
            F.when(a["tokens"] + t["tokens"] <= history, F.concat(F.array(t), a["kept"])).otherwise(a["kept"]).alias("kept"),
            (a["tokens"] + t["tokens"]).alias("tokens")))["kept"]

    def window(repeated: Column, own: Column, used: Column) -> Column:
        return F.struct(repeated.alias("repeated"), own.alias("own"), used.alias("used")).cast(WINDOW)

    def add(done: Column, item: Column) -> Column:
        turn, now = item["turn_data"], done["window"]
        begins = (F.size(now["own"]) > 0) & (now["used"] + turn["tokens"] > room)
        fits = window(now["repeated"], F.concat(now["own"], F.array(turn)), now["used"] + turn["tokens"])
        before = window(F.concat(now["repeated"], F.array(turn)), now["own"], now["used"])
        first = window(recent(done), F.array(turn), turn["tokens"])
        return F.struct(
            F.when(item["own"] & begins, F.concat(done["done"], F.array(now))).otherwise(done["done"]).alias("done"),
            F.when(~item["own"], before).when(begins | (F.size(now["own"]) == 0), first).otherwise(fits).alias("window"))

    start = F.struct(F.array().cast(f"array<{WINDOW}>").alias("done"), F.expr(f"named_struct('repeated', array(), 'own', array(), 'used', 0L)").cast(WINDOW).alias("window"))
    windows = groups.select("conv_id", "part", "system", F.posexplode(F.aggregate("turns", start, add, lambda a: F.concat(a["done"], F.array(a["window"])))).alias("at", "window"))
    own, repeated = F.col("window.own"), F.col("window.repeated")
    opening = F.concat(repeated, own)[0]
    with_system = F.when(F.col("system").isNotNull() & (F.col("system") < opening), F.concat(F.array("system"), repeated)).otherwise(repeated)
    written = windows.select("conv_id", F.struct("part", "at").alias("place"), with_system.alias("repeated"), own.alias("own"))
    head = lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))
    piece = lambda learn: lambda t: F.struct(head(t).alias("head"), escape(t["text"]).alias("text"), (F.lit(learn) & (t["role"] == "assistant")).alias("learn"))
    pieces = written.select("conv_id", "place", F.size("repeated").alias("repeated"), F.explode(F.array(F.concat(F.transform("repeated", piece(False)), F.transform("own", piece(True))))).alias("pieces"))
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"))

    def measure(a: Column, p: Column) -> Column:
        first = a["at"] + F.length(p["head"])
        span = F.struct(first.cast("bigint").alias("start"), (first + F.length(p["text"])).cast("bigint").alias("end"))
        return F.struct((first + F.length(p["text"]) + len(END)).cast("bigint").alias("at"), F.when(p["learn"], F.concat(a["spans"], F.array(span))).otherwise(a["spans"]).alias("spans"))

    return pieces.select(
        "conv_id", "place", F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "").alias("text"), "repeated",
        F.aggregate("pieces", begin, measure)["spans"].alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: ``conv_id``, ``place``, ``turns`` (``role``
    and ``text`` of the turns not repeated) and ``learnt`` (the text under the
    loss spans), with all escapes undone."""
    written = F.slice(F.split("text", r"<\|end\|>"), F.col("repeated") + 1, F.size(F.split("text", r"<\|end\|>")) - 1 - F.col("repeated"))

    def parts(turn: Column) -> Column:
        role = F.substring_index(turn, TEXT, 1)
        return F.struct(unescape(F.substr(role, F.lit(len(TURN) + 1))).alias("role"), unescape(F.substr(turn, F.length(role) + len(TEXT) + 1)).alias("text"))

    learnt = F.transform("loss", lambda s: unescape(F.substr("text", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return windows.select("conv_id", "place", F.transform(written, parts).alias("turns"), F.array_join(learnt, "").alias("learnt"), F.length("text").alias("chars"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row a conversation, read back from its windows: turns, digest of
    them (role, line feed, text, line feed), length and digest of the text to
    learn, and code points written."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read_windows(windows).select("conv_id", "place", F.size("turns").alias("n"), said.alias("said"), "learnt", "chars")
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "said", "learnt"))).alias("windows"), F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    learnt = F.array_join("windows.learnt", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("windows.said", ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("bigint").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars")
