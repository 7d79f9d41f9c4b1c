"""Format conversations as training texts of bounded size, with a mask of what a model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tokens of a training text, and of the earlier turns that a later text of a conversation repeats.
BUDGET = 2048
HISTORY = 512

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """The text without ``<|``: a backslash more between ``<`` and ``|`` wherever only backslashes part them."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _estimated_tokens(text: Column) -> Column:
    return F.ceil(F.octet_length(text) / 4)


def _marked_turns(conversations: DataFrame, history: int) -> DataFrame:
    """One row per turn: its formatted ``piece``, prefix sums of tokens and characters, and where its history starts."""
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    opening = F.concat(F.lit(START), escape(role), F.lit("\n"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # Earlier turns from whose start on no more than ``history`` tokens come before this one.
    recent = Window.partitionBy("conv_id").orderBy("tokens_before").rangeBetween(-history, -1)
    return (conversations.select("conv_id", "turn", "role", "text")
            .withColumn("opening", opening).withColumn("body", escape(F.coalesce("text", F.lit(""))))
            .withColumn("piece", F.concat("opening", "body", F.lit(END)))
            .withColumn("tokens", _estimated_tokens(F.col("piece")))
            .select("conv_id", "role", "piece", "tokens",
                    F.length("opening").alias("text_at"), F.length("body").alias("text_chars"),
                    F.row_number().over(in_order).alias("place"),
                    F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
                    F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)).alias("chars_before"))
            .withColumn("history", F.coalesce(F.min("place").over(recent), F.col("place"))))


def _spans(turns: Column, budget: int) -> Column:
    """First new turn and first repeated turn of each text. A text ends before the turn whose prefix sum passes its limit."""
    head = F.when(F.get(turns, 0)["role"] == "system", 1).otherwise(0)
    head_tokens = F.when(head == 1, F.get(turns, 0)["tokens"]).otherwise(0)

    def step(state: Column, turn: Column) -> Column:
        full = turn["tokens_before"] + turn["tokens"] > state["limit"]
        since = F.greatest(turn["history"], head + 1)
        repeated = turn["tokens_before"] - F.get(turns, since - 1)["tokens_before"]
        fits = head_tokens + repeated + turn["tokens"] <= budget
        since, repeated = F.when(fits, since).otherwise(turn["place"]), F.when(fits, repeated).otherwise(0)
        limit = turn["tokens_before"] + budget - head_tokens - repeated
        # A turn above the budget has a text of its own.
        limit = F.greatest(limit, turn["tokens_before"] + turn["tokens"])
        return F.struct(
            F.when(full, F.concat(state["spans"], F.array(F.struct(turn["place"].alias("new"), since.alias("since")))))
            .otherwise(state["spans"]).alias("spans"),
            F.when(full, limit).otherwise(state["limit"]).cast("long").alias("limit"))

    first = F.struct(F.array(F.struct(F.lit(1).alias("new"), F.lit(1).alias("since"))).alias("spans"),
                     F.greatest(F.lit(budget), F.get(turns, 0)["tokens"]).cast("long").alias("limit"))
    return F.aggregate(turns, first, step)["spans"]


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                         learned_role: str = "assistant") -> DataFrame:
    """Training texts of every conversation (conv_id, turn, role, text), none above ``budget`` tokens if its turns allow it.

    Prefix sums of the turns' tokens (estimated, four bytes each) tell where
    texts are cut, always between turns. Each text after the first repeats the
    system turn that opens the conversation and up to ``history`` tokens of the
    turns before, if they leave room for the next turn. A turn above the budget
    is kept whole.

    Returns conv_id, part (from 1), text, new_from (characters before the first
    turn that is not repeated) and loss, the start and length in characters of
    what the model learns from: the texts of ``learned_role``, each in one part
    only. Control strings inside a text are escaped; ``read_conversations``
    reverses that.

    Turns are ordered by turn, equal ones by role and text; repeated rows stay.
    Null roles and texts are empty ones, and rows with a null conv_id make up
    one conversation. Other columns are ignored. A conversation has to fit in
    one row. Only built-in functions run, so no text leaves the JVM.
    """
    turn = F.struct("place", "role", "piece", "tokens", "text_at", "text_chars", "tokens_before", "chars_before", "history")
    whole = (_marked_turns(conversations, history).groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
             .withColumn("spans", _spans(F.col("turns"), budget)))
    system = F.when(F.get("turns", 0)["role"] == "system", F.get("turns", 0)["piece"]).otherwise("")
    text_of = lambda first, stop: F.array_join(
        F.transform(F.slice("turns", first, stop - first), lambda t: t["piece"]), "")

    def part(span: Column, i: Column) -> Column:
        stop = F.coalesce(F.get("spans", i + 1)["new"], F.size("turns") + 1)
        head = F.when(i > 0, system).otherwise("")
        chars = lambda place: F.get("turns", place - 1)["chars_before"]
        shift = F.length(head) - chars(span["since"])
        learned = F.filter(F.slice("turns", span["new"], stop - span["new"]), lambda t: t["role"] == learned_role)
        return F.struct(
            (i + 1).alias("part"), F.concat(head, text_of(span["since"], stop)).alias("text"),
            F.when(i > 0, chars(span["new"]) + shift).otherwise(0).alias("new_from"),
            F.transform(learned, lambda t: F.struct((t["chars_before"] + shift + t["text_at"]).alias("start"),
                                                    t["text_chars"].cast("long").alias("length"))).alias("loss"))

    return whole.select("conv_id", F.explode(F.transform("spans", part)).alias("part")).select("conv_id", "part.*")


def read_conversations(parts: DataFrame) -> DataFrame:
    """Conversations as ``format_conversations`` got them, read from its texts.

    Returns conv_id, turns (role, text), all ``learned`` texts in order, and
    ``chars``, the characters of all formatted texts.
    """
    def turn(piece: Column) -> Column:
        opening = F.substring_index(piece, "\n", 1)
        role = unescape(F.substring(opening, len(START) + 1, F.length(opening)))
        return F.struct(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")).alias("role"),
                        unescape(F.substring(piece, F.length(opening) + 2, F.length(piece))).alias("text"))

    new = F.substring("text", (F.col("new_from") + 1).cast("int"), F.length("text"))
    pieces = F.filter(F.split(new, END.replace("|", r"\|")), lambda p: p != "")
    learned = F.transform("loss", lambda s: unescape(F.substring("text", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    rows = parts.select("conv_id", F.struct("part", F.transform(pieces, turn).alias("turns"), learned.alias("learned")).alias("p"),
                        F.length("text").alias("chars"))
    return (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("p")).alias("p"), F.sum("chars").alias("chars"))
            .select("conv_id", F.flatten("p.turns").alias("turns"), F.flatten("p.learned").alias("learned"), "chars"))
