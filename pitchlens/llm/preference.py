"""Preference pairs as training examples.

A pair holds a chosen and a rejected conversation. The turns they share at
the start are rendered once as the prompt, the rest as two completions whose
segments say whether the model is to learn them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.columns import let

LEARNED_ROLE = "assistant"


def unmarked(text: Column) -> Column:
    """``text`` without marks: each ``<|`` gets a backslash between, one with backslashes another one."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), unmarked(turn["role"]), F.lit("|>\n"))


def _content(turn: Column) -> Column:
    return F.concat(unmarked(turn["text"]), F.lit("<|end|>\n"))


def render_turn(turn: Column) -> Column:
    """A turn as text: a header line with its role, the content and an end mark."""
    return F.concat(_header(turn), _content(turn))


def format_preferences(turns: DataFrame, pair: str = "pair_id", side: str = "side", order: str = "turn",
                       role: str = "role", text: str = "text") -> DataFrame:
    """One row a pair: ``prompt``, ``prompt_turns``, ``chosen`` and ``rejected``.

    ``turns`` has a row for each turn of each conversation, ``side`` being
    'chosen' or 'rejected'; other sides are ignored. A completion is a list of
    (text, learn) segments in order; only what the assistant says is learned, its
    header and all other turns are masked. Repeated rows count once; turns with
    the same number follow each other by role and text; null roles and texts
    are empty. A pair with one side has an empty prompt and an empty
    completion for the other; equal conversations have two empty completions.
    Marks inside a role or text are escaped, so no text can pass for a turn.
    """
    one = F.struct(F.col(order).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                   F.coalesce(F.col(text), F.lit("")).alias("text"))

    def side_turns(name: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col(side) == name, one)))

    pairs = (turns.filter(F.col(side).isin("chosen", "rejected")).groupBy(F.col(pair).alias("pair"))
             .agg(side_turns("chosen").alias("c"), side_turns("rejected").alias("r")))
    same = F.zip_with("c", "r", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    shared = let(F.array_position(same, False), lambda p: F.when(p > 0, p - 1).otherwise(F.size(same))).cast("int")

    def completion(side_: str) -> Column:
        rest = F.slice(side_, F.col("prompt_turns") + 1, F.greatest(F.size(side_) - F.col("prompt_turns"), F.lit(0)))
        return F.flatten(F.transform(rest, lambda t: F.when(t["role"] == LEARNED_ROLE, F.array(
            F.struct(_header(t).alias("text"), F.lit(False).alias("learn")),
            F.struct(_content(t).alias("text"), F.lit(True).alias("learn")))).otherwise(
            F.array(F.struct(render_turn(t).alias("text"), F.lit(False).alias("learn"))))))

    return (pairs.withColumn("prompt_turns", shared)
            .select(F.col("pair").alias(pair), "prompt_turns",
                    F.array_join(F.transform(F.slice("c", F.lit(1), F.col("prompt_turns")), render_turn), "")
                    .alias("prompt"),
                    completion("c").alias("chosen"), completion("r").alias("rejected")))
