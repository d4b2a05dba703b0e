"""Preference pairs rendered as one prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import stored

START, END = "<|im_start|>", "<|im_end|>"


def _segments(turns: Column, trained: bool) -> Column:
    """Text pieces of a list of turns, each with its loss mask: only what an
    assistant says, and the mark that ends it, is trained on."""
    piece = lambda text, mask: F.struct(text.alias("text"), mask.alias("train"))
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                piece(F.concat(F.lit(START), t["role"], F.lit("\n")), F.lit(False)),
                piece(F.concat(t["text"], F.lit(END)), (t["role"] == "assistant") & F.lit(trained)),
                piece(F.lit("\n"), F.lit(False)),
            ),
        )
    )


def format_preferences(turns: DataFrame) -> DataFrame:
    """Format chosen and rejected conversations for preference training.

    ``turns`` has pair_id, chosen (boolean), turn, role and text. The longest
    run of leading turns on which both conversations agree is rendered once, as
    ``prompt``; what follows becomes the completions ``chosen`` and
    ``rejected``, lists of text pieces with a ``train`` mask that is true for
    assistant turns. ``prompt_turns`` counts the turns of the prompt.

    One row per pair, which is one example for training. Turns without a pair_id
    belong to no conversation, so each different one gives a row of its own. Repeated
    turns count once; different turns with the same number follow each other by role
    and text. A null turn number comes first; a null role or text is empty. A pair whose
    conversations are equal has a prompt only; one without a chosen or rejected
    side has an empty prompt. Markers inside a text are broken up, so that they
    can't open or close a turn.
    """
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")
    merged = (
        turns.select("pair_id", "chosen", "turn", F.coalesce("role", F.lit("")).alias("role"), plain.alias("text"))
        .withColumn("alone", F.when(F.col("pair_id").isNull(), F.xxhash64("turn", "role", "text")))
        .groupBy("pair_id", "alone", "turn", "role", "text")
        .agg(F.max("chosen").alias("in_chosen"), F.max(~F.col("chosen")).alias("in_rejected"))
    )
    merged = stored(merged, "preference-turns")
    number = F.coalesce(F.col("turn"), F.lit(-(1 << 62))).cast("long")
    # The first turn on which the two sides differ.
    fork = merged.groupBy("pair_id", "alone").agg(F.min(F.when(~(F.col("in_chosen") & F.col("in_rejected")), number)).alias("fork"))
    turn = F.struct(number.alias("turn"), "role", "text")
    shared = F.col("fork").isNull() | (number < F.col("fork"))
    pick = lambda cond: F.sort_array(F.collect_list(F.when(cond, turn)))
    same = merged["pair_id"].eqNullSafe(F.col("_pair")) & merged["alone"].eqNullSafe(F.col("_alone"))
    pairs = (
        merged.join(fork.withColumnsRenamed({"pair_id": "_pair", "alone": "_alone"}), same)
        .groupBy("pair_id", "alone")
        .agg(
            pick(shared).alias("prompt"),
            pick(~shared & F.col("in_chosen")).alias("chosen"),
            pick(~shared & F.col("in_rejected")).alias("rejected"),
        )
    )
    prompt = F.array_join(F.transform(_segments(F.col("prompt"), False), lambda s: s["text"]), "")
    return pairs.select(
        "pair_id",
        F.size("prompt").alias("prompt_turns"),
        prompt.alias("prompt"),
        _segments(F.col("chosen"), True).alias("chosen"),
        _segments(F.col("rejected"), True).alias("rejected"),
    )
