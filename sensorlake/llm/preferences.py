"""Format pairs of a preferred and a rejected conversation for preference training.

The turns that both share from the start become one prompt. What follows is given for each
of the two, in pieces that are marked as trained on or not: only what the assistant says is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its ``turns`` (role, text) in the order of ``turn``.

    Turns with the same number follow each other by role and text, null first. Rows with a
    null ``conv_id`` can't be told apart and are left out.
    """
    rows = turns.where("conv_id IS NOT NULL").groupBy("conv_id")
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), *[
        F.struct(F.col(c).isNotNull().alias("known"), F.coalesce(c, F.lit("")).alias("value")).alias(c) for c in ("role", "text")
    ])))
    value = lambda x, c: F.when(x[c]["known"], x[c]["value"]).alias(c)
    return rows.agg(ordered.alias("turns")).select(
        "conv_id", F.transform("turns", lambda x: F.struct(value(x, "role"), value(x, "text"))).alias("turns")
    )


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _pieces(turns: Column) -> Column:
    """Each turn as its head, never trained on, and its body, trained on if the assistant speaks."""
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    assistant = lambda turn: F.coalesce(turn["role"] == "assistant", F.lit(False))
    return F.flatten(
        F.transform(turns, lambda t: F.array(piece(_head(t), F.lit(False)), piece(_body(t), assistant(t))))
    )


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with ``prompt``, ``chosen`` and ``rejected`` in place of the two arrays of turns (role, text).

    ``prompt`` is the longest run of equal turns from the start, as text. The other two are
    arrays of pieces (``text``, ``trained``); prompt and pieces together give the whole
    conversation. Equal conversations have no pieces, and so has one that the other only
    continues. Null turns arrays count as empty, null texts as empty, and a null role is
    written as ``unknown``. Repeated rows stay. Other columns named like a result are replaced.
    """
    turns = "array<struct<role: string, text: string>>"
    both = pairs.select(
        F.struct("*").alias("row"),
        *[
            F.coalesce(F.col(c).cast(turns), F.array().cast(turns)).alias(name)
            for c, name in ((chosen, "chosen"), (rejected, "rejected"))
        ],
    )
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: ~a.eqNullSafe(b)), True)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int")
    rest = lambda c: _pieces(F.slice(c, F.col("shared") + 1, F.size(c)))
    prompt = F.transform(F.slice("chosen", F.lit(1), F.col("shared")), lambda t: F.concat(_head(t), _body(t)))
    return both.withColumn("shared", shared).select(
        *[F.col(f"row.`{c}`") for c in pairs.columns if c not in {chosen, rejected, "prompt", "chosen", "rejected"}],
        F.array_join(prompt, "").alias("prompt"),
        rest("chosen").alias("chosen"),
        rest("rejected").alias("rejected"),
    )
