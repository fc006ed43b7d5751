"""Format conversations as training windows of bounded length with a loss mask.

A conversation's turns are laid end to end, and the running sum of their token
counts decides which window each turn belongs to.  A window therefore always
holds whole turns.  It starts with the conversation's system turn and with the
last turns of the window before it, as far as they fit the history budget.
Repeated turns are context only: each assistant text is a target exactly once.

Template: every turn is ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed.  Inside texts and roles a backslash is put
into each ``<|``, so a text can never open or close a turn; ``unescape`` takes
it out again.

All work is done by built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Turns of one conversation summed in one step, so that a long conversation is spread over tasks.
TURNS_PER_STEP = 1024


def escape(text: Column) -> Column:
    """Put a backslash after the ``<`` of every ``<|``, also of those that already hold some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def word_tokens(text: Column) -> Column:
    """Rough number of tokens: one for every four characters, and four for the turn's marks."""
    return F.ceil(F.length(text) / 4) + 4


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    count_tokens=word_tokens,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per training window.

    ``<conv_col>, window, n_context, text, targets``: the first ``n_context``
    turns of ``text`` are repeated context, and ``targets`` lists where the loss
    applies as ``(start, length)`` in characters from 0.

    Turns are ordered by turn number; turns with equal numbers by role and text.
    A null role or text counts as empty; a line feed in a role becomes a space.
    The new turns of a window take up to half of what ``history`` and the system
    turn leave of ``budget`` before its last turn is added.  So a window keeps the
    budget unless one single turn is longer than that half, or the system turn
    longer than half of what ``history`` leaves; such turns are kept whole.
    """
    space = max(4, budget - history)
    rows = turns.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("body"),
    ).withColumns({"tokens": count_tokens(F.col("body")).cast("long"), "step": F.floor(F.col("turn") / TURNS_PER_STEP)})

    # Tokens before each turn: within its step, plus those of all earlier steps.
    earlier = Window.partitionBy("conv").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    opening_turn = F.first("first").over(Window.partitionBy("conv").orderBy("step"))
    repeated = F.when(F.col("opening.role") == "system", F.least(F.col("opening.tokens"), F.lit(space // 2))).otherwise(0)
    steps = (
        rows.groupBy("conv", "step")
        .agg(F.sum("tokens").alias("sum"), F.min(F.struct("turn", "role", "body", "tokens")).alias("first"))
        .withColumns({"base": F.coalesce(F.sum("sum").over(earlier), F.lit(0)), "opening": opening_turn})
        .select("conv", "step", "base", "sum", "first", F.floor((space - repeated) / 2).alias("room"))
    )
    within = Window.partitionBy("conv", "step").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, -1)
    bases = steps.select(F.col("conv").alias("step_conv"), F.col("step").alias("step_nr"), "base", "room")
    same_step = F.col("conv").eqNullSafe(F.col("step_conv")) & F.col("step").eqNullSafe(F.col("step_nr"))
    placed = (
        rows.withColumns({"before": F.coalesce(F.sum("tokens").over(within), F.lit(0)), "nth": F.count(F.lit(1)).over(within)})
        .join(bases, same_step)
        .select("conv", "step", "turn", "role", "body", "tokens", "nth", "room", (F.col("base") + F.col("before")).alias("at"))
        # A turn longer than the room starts a window of its own, after the turns before it.
        .withColumn("window", 2 * F.floor(F.col("at") / F.col("room")) + (F.col("tokens") > F.col("room")).cast("int"))
    )

    # The conversation's first turn is repeated in every window if it is the system's.
    opening = steps.groupBy("conv").agg(F.min(F.struct("step", "first")).alias("opening"), F.sum("sum").alias("total"), F.min("room").alias("room"))
    system = opening.filter(F.col("opening.first.role") == "system").select(
        "conv",
        F.explode(F.sequence(F.lit(1).cast("long"), 2 * F.floor(F.col("total") / F.col("room")) + 1)).alias("window"),
        F.lit(0).alias("part"),
        F.struct(F.lit(None).cast("long").alias("step"), F.lit(0).cast("long").alias("nth")).alias("order"),
        F.lit("system").alias("role"),
        F.col("opening.first.body").alias("body"),
        (F.col("opening.first.tokens") > F.col("room")).cast("int").alias("own_window"),
    )
    system = system.filter(F.col("window") != F.col("own_window")).drop("own_window")
    order = F.struct("step", "nth").alias("order")
    new = placed.select("conv", "window", F.lit(2).alias("part"), order, "role", "body")
    following = 2 * (F.floor(F.col("window") / 2) + 1)
    past = placed.filter((F.col("at") >= following / 2 * F.col("room") - history) & (F.col("window") % 2 == 0) & (F.col("at") > 0)).select(
        "conv", following.alias("window"), F.lit(1).alias("part"), order, "role", "body"
    )

    parts = new.unionByName(past).unionByName(system)
    piece = F.concat(F.lit(START), escape(F.regexp_replace("role", "\n", " ")), F.lit("\n"), escape("body"), F.lit(END))
    in_window = Window.partitionBy("conv", "window").orderBy("part", "order").rowsBetween(Window.unboundedPreceding, -1)
    written = parts.withColumn("piece", piece).withColumn(
        "begin", F.coalesce(F.sum(F.length("piece")).over(in_window), F.lit(0))
    )
    length = F.length(escape("body"))
    target = F.struct(
        (F.col("begin") + F.length("piece") - len(END) - length).alias("start"), length.cast("long").alias("length")
    )
    return (
        written.groupBy("conv", "window")
        .agg(
            F.sort_array(F.collect_list(F.struct("begin", "piece"))).alias("pieces"),
            F.sum((F.col("part") < 2).cast("int")).alias("n_context"),
            F.max("part").alias("newest"),
            F.sort_array(F.collect_list(F.when((F.col("part") == 2) & (F.col("role") == "assistant"), target))).alias("targets"),
        )
        .filter(F.col("newest") == 2)  # no window of repeated turns alone
        .select(
            F.col("conv").alias(conv_col),
            "window",
            "n_context",
            F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("text"),
            "targets",
        )
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: adds ``turns`` (role and text of each new turn) and ``target_text``."""
    blocks = F.split("text", r"<\|im_end\|>\n")
    own = F.slice(blocks, F.col("n_context") + 1, F.size(blocks) - 1 - F.col("n_context"))

    def turn(block: Column) -> Column:
        head = F.substring_index(F.substring(block, F.lit(len(START) + 1), F.length(block)), "\n", 1)
        body = F.substring(block, F.instr(block, "\n") + 1, F.length(block))
        return F.struct(unescape(head).alias("role"), unescape(body).alias("text"))

    target = F.transform("targets", lambda t: unescape(F.substring(F.col("text"), (t["start"] + 1).cast("int"), t["length"].cast("int"))))
    return windows.withColumns({"turns": F.transform(own, turn), "target_text": F.array_join(target, "")})


def conversation_digests(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What formatted windows hold of each conversation, read back from them.

    ``<conv_col>, n_turns, turns_sha256`` over role, line feed, text, line feed
    of every turn; ``loss_chars, loss_sha256`` of all text under the loss mask;
    ``formatted_chars`` of all windows.
    """
    read = read_windows(windows).withColumn(
        "told", F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    )
    merged = read.groupBy(conv_col).agg(
        F.sum(F.size("turns")).cast("long").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("window", "told", "target_text"))).alias("all"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
    )
    loss = F.array_join(F.transform("all", lambda w: w["target_text"]), "")
    return merged.select(
        conv_col,
        "n_turns",
        F.sha2(F.array_join(F.transform("all", lambda w: w["told"]), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
