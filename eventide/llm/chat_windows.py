"""Chat conversations as training texts of bounded length.

A conversation becomes one or more windows of whole turns. Prefix sums of the turns'
token counts choose where windows end. Every later window starts with the system turn
and the last few turns before it; those repeated turns never count for the loss, so
each assistant text is a training target exactly once.

Everything is DataFrame operations. Turns of a very long conversation are numbered in
chunks, so no task needs a whole conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.token_counts import estimated_tokens
from eventide.operators.joins import null_safe_join

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Tokens that the marks, the role and the line break add to a turn.
MARK_TOKENS = 5
# Turns per chunk in the two-level numbering.
CHUNK_TURNS = 256


@dataclass(frozen=True)
class WindowBudget:
    """How the tokens of a window are shared out.

    ``history_turns`` turns are repeated at most, as far as they fit ``history_tokens``.
    A system turn of more than ``system_tokens`` stays in the first window only.
    """

    tokens: int = 4096
    system_tokens: int = 512
    history_turns: int = 2
    history_tokens: int = 512

    @property
    def new_tokens(self) -> int:
        return self.tokens - self.system_tokens - self.history_tokens


def escape(text: Column) -> Column:
    """Put a backslash into each "<|" (and one more into "<\\|" and so on), so that no
    text can hold a control string; :func:`unescape` takes it out again."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at the first line break, so its own ones are written as %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _numbered(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add each turn's ``position`` in its conversation, the tokens before it (``begin``)
    and the number of large turns up to it (``larges``)."""
    order = Window.partitionBy("conv_id", "chunk").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    large = F.col("tokens") > budget.new_tokens / 4
    rows = (
        turns.withColumn("chunk", F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(-(1 << 62))))
        .withColumn("large", large)
        .withColumn("position", F.row_number().over(order).cast("long"))
        .withColumn("begin", F.sum("tokens").over(so_far) - F.col("tokens"))
        .withColumn("larges", F.sum(F.col("large").cast("long")).over(so_far))
    )
    totals = turns.withColumn("chunk", F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(-(1 << 62)))).groupBy("conv_id", "chunk").agg(
        F.count("*").alias("n"), F.sum("tokens").alias("sum"), F.sum(large.cast("long")).alias("n_large")
    )
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "conv_id", "chunk", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"before_{c}") for c in ("n", "sum", "n_large")]
    )
    return null_safe_join(rows, offsets, ["conv_id", "chunk"]).select(
        "conv_id", "role", "text", "tokens", "large",
        (F.col("position") + F.col("before_n")).alias("position"),
        (F.col("begin") + F.col("before_sum")).alias("begin"),
        (F.col("larges") + F.col("before_n_large")).alias("larges"),
    )


def format_windows(
    conversations: DataFrame,
    budget: WindowBudget = WindowBudget(),
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per window: ``conv_id``, ``first_turn`` (position of its first new turn, from
    1), ``text``, ``repeated`` (how many leading turns are repeated), ``loss`` (an array of
    ``start`` and ``length`` in code points: the texts of new assistant turns) and ``tokens``.

    New turns of a window have at most ``budget.new_tokens`` tokens. A turn of more than
    a quarter of that has a window of its own, where it stays whole however long it is.
    Turns are ordered by turn number, nulls first; equal numbers by role and text. A
    null role or text is empty. Repeated rows are turns of their own.
    """
    turns = conversations.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("tokens", estimated_tokens(F.col("text")) + MARK_TOKENS)
    # Other turns start in one block of 3/4 of the budget and overshoot it by 1/4 at most.
    block = F.when(~F.col("large"), F.floor(F.col("begin") / (0.75 * budget.new_tokens)))
    span = Window.partitionBy("conv_id", "larges", "large", block)
    placed = _numbered(turns, budget).withColumn("first_turn", F.min("position").over(span))
    columns = ["conv_id", "first_turn", "position", "role", "text", "tokens"]
    later = placed.where("position = first_turn and position > 1").select("conv_id", "first_turn", F.col("begin").alias("window_begin"))
    system = placed.where(f"position = 1 and role = 'system' and tokens <= {budget.system_tokens}").drop("first_turn")
    recent = later.withColumn("position", F.explode(F.expr(f"sequence(1, {budget.history_turns})")))
    recent = recent.withColumn("position", F.col("first_turn") - F.col("position"))
    history = (
        null_safe_join(recent, placed.drop("first_turn"), ["conv_id", "position"], "inner")
        .where(F.col("window_begin") - F.col("begin") <= budget.history_tokens)
        .where(~((F.col("position") == 1) & (F.col("role") == "system") & (F.col("tokens") <= budget.system_tokens)))
    )
    repeated = null_safe_join(later, system, ["conv_id"], "inner").select(columns).union(history.select(columns))
    pieces = (
        placed.select(*columns, F.lit(False).alias("again"))
        .union(repeated.withColumn("again", F.lit(True)))
        .withColumn("head", F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n")))
        .withColumn("body", escape(F.col("text")))
        .withColumn("piece", F.concat("head", "body", F.lit(TURN_END + "\n")))
    )
    before = Window.partitionBy("conv_id", "first_turn").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn(
        "start", F.coalesce(F.sum(F.char_length("piece")).over(before), F.lit(0)) + F.char_length("head")
    )
    target = (F.col("role") == "assistant") & ~F.col("again")
    return (
        pieces.groupBy("conv_id", "first_turn")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "piece"))).alias("parts"),
            F.sum(F.col("again").cast("int")).alias("repeated"),
            F.sort_array(
                F.collect_list(F.when(target, F.struct("start", F.char_length("body").cast("long").alias("length"))))
            ).alias("loss"),
            F.sum("tokens").alias("tokens"),
        )
        .select("conv_id", "first_turn", F.array_join("parts.piece", "").alias("text"), "repeated", "loss", "tokens")
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Add to each window ``turns``, its new turns as an array of ``role`` and ``text``, and
    ``targets``, the texts under its loss mask; both come from the formatted text alone."""
    parts = F.split("text", r"<\|im_end\|>\n")
    fresh = F.slice(parts, F.col("repeated") + 1, F.greatest(F.size(parts) - 1 - F.col("repeated"), F.lit(0)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(
            _unescape_role(F.substr(role, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape(F.substr(part, F.char_length(role) + 2)).alias("text"),
        )

    return windows.withColumn("turns", F.transform(fresh, turn)).withColumn(
        "targets", F.transform("loss", lambda x: unescape(F.substr(F.col("text"), (x["start"] + 1).cast("int"), x["length"].cast("int"))))
    )


def digests(windows: DataFrame) -> DataFrame:
    """Per conversation, read back from its windows: the number of turns, hashes of all
    turns and of all training targets in order, and the length of the formatted text."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        read_back(windows)
        .select(
            "conv_id", F.size("turns").alias("n"), F.char_length("text").alias("chars"),
            F.struct("first_turn", F.array_join(said, "").alias("said"), F.array_join("targets", "").alias("learnt")).alias("window"),
        )
        .groupBy("conv_id")
        .agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list("window")).alias("windows"))
        .withColumn("learnt", F.array_join("windows.learnt", ""))
        .select(
            "conv_id", "n_turns", F.sha2(F.array_join("windows.said", ""), 256).alias("turns_sha256"),
            F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars",
        )
    )
