"""Format preference pairs for training: one shared prompt and two masked completions.

A pair is a chosen and a rejected conversation. The turns in which both begin alike are rendered
once as the prompt; what follows becomes the two completions. A mask gives the characters of each
completion that a model is trained on: the assistant's words, not the markers or other roles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.once import with_once

OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation as one array of ``role, text`` in order of ``turn``.

    A repeated row counts once. Turns of one number keep the order of role and text, and a turn
    without a number comes first. A null role reads ``user`` and a null text is empty.
    """
    role, text = F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    rows = turns.select("conv_id", "turn", role, text).distinct()
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "role", "text")))
    whole = rows.groupBy("conv_id").agg(ordered.alias("turns"))
    return whole.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _filled(turns: Column) -> Column:
    """Turns with a role and a text each; a null in place of a turn is none."""

    def fill(t: Column) -> Column:
        return F.struct(F.coalesce(t["role"], F.lit("user")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))

    return F.transform(F.filter(turns, lambda t: t.isNotNull()), fill)


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit(CLOSE), turn["text"], F.lit(END))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _mask(turns: Column) -> Column:
    """Start and end of the trained characters in a rendered completion, its end marker included."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["role"]) + len(OPEN + CLOSE)
        end = start + F.length(turn["text"]) + len(END)
        spans = F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        kept = F.when(turn["role"] == TRAINED_ROLE, spans).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    return F.aggregate(turns, empty, add, lambda state: state["spans"])


def preference_pairs(pairs: DataFrame) -> DataFrame:
    """Format ``pairs(pair_id, chosen, rejected)``, both arrays of ``role, text``.

    Returns ``pair_id, n_shared, prompt, chosen, chosen_mask, rejected, rejected_mask``. A null
    conversation has no turns, a null role reads ``user`` and a null text is empty. If one conversation is the beginning of the other, its completion
    is empty, as are both completions of equal conversations.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    given = pairs.select("pair_id", _filled(F.coalesce("chosen", none)).alias("a"), _filled(F.coalesce("rejected", none)).alias("b"))
    alike = F.zip_with("a", "b", lambda x, y: x.isNotNull() & y.isNotNull() & x.eqNullSafe(y))
    parted = F.array_position(alike, F.lit(False)).cast("int")
    cut = with_once(given, n_shared=F.when(parted > 0, parted - 1).otherwise(F.size("a")))
    rest = {name: F.slice(name, F.col("n_shared") + 1, F.size(name)) for name in ("a", "b")}
    split = with_once(cut, shared=F.slice("a", F.lit(1), F.col("n_shared")), chosen=rest["a"], rejected=rest["b"])
    return split.select(
        "pair_id", "n_shared", _text(F.col("shared")).alias("prompt"),
        _text(F.col("chosen")).alias("chosen"), _mask(F.col("chosen")).alias("chosen_mask"),
        _text(F.col("rejected")).alias("rejected"), _mask(F.col("rejected")).alias("rejected_mask"),
    )
