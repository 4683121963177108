"""Combine turn keys (the sort keys for cuts, defined in ``cutting``) from different tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import is_finite
from starsift.operators.graph.cutting import ties_with
from starsift.plans.checkpoints import materialize, row_count
from starsift.plans.joins import lookup

# Scores are compared within buckets of this relative width, 1000 times the tie tolerance.
_SCORE_BUCKET_WIDTH = 1e-6


def next_turn_key(previous_turn: str, local_turn: str) -> Column:
    """Return the global key of a cut with ``local_turn`` in a run following ``previous_turn``."""
    prefix = F.filter(
        previous_turn, lambda value: ties_with(-F.col(local_turn)[0], -value)
    )
    return F.concat(prefix, local_turn)


def merge_tied_turns(cuts: DataFrame) -> DataFrame:
    """Replace scores that tie within the tolerance with one value in materialized turn keys.

    Scores are scanned in descending order. Each either ties with the current group's leader (its
    highest score) or starts a new group. Each bucket also includes the scores of the bucket above,
    which may contain the leader of its highest scores.
    """
    scores = cuts.select((-F.element_at("turn", -1)).alias("score")).filter(
        is_finite("score")
    )
    score_bucket = F.floor(F.log("score") / _SCORE_BUCKET_WIDTH)
    bucketed = scores.select(
        "score", F.explode(F.array(score_bucket, score_bucket - 1)).alias("cell")
    )
    buckets = bucketed.groupBy("cell").agg(
        F.sort_array(F.collect_set("score"), asc=False).alias("scores")
    )

    def append_unless_tied(acc: Column, score: Column) -> Column:
        is_tied = ties_with(score, F.element_at(acc, -1))
        return F.when(is_tied, acc).otherwise(F.array_append(acc, score))

    leaders = F.aggregate("scores", F.slice("scores", 1, 1), append_unless_tied).alias(
        "leaders"
    )
    leader = F.array_min(
        F.filter("leaders", lambda candidate: candidate >= F.col("score"))
    )
    with_leaders = buckets.select("*", leaders).select(
        "*", F.explode("scores").alias("score")
    )
    replacements = with_leaders.filter(
        (score_bucket == F.col("cell")) & (leader != F.col("score"))
    )
    replacements = materialize(
        replacements.select(-F.col("score"), -leader).toDF("value", "tied")
    )
    if not row_count(replacements):
        return cuts

    elements = cuts.select("turn", F.posexplode("turn").alias("at", "value")).distinct()
    element = F.struct("at", F.coalesce("tied", "value").alias("value"))
    turns = lookup(elements, replacements, "value", "left").groupBy("turn")
    turns = turns.agg(F.sort_array(F.collect_list(element))["value"].alias("tied"))
    suffix_maxima = F.filter(
        "tied",
        lambda value, i: value == F.array_max(F.slice("tied", i + 1, F.size("tied"))),
    )
    updated_cuts = lookup(cuts, materialize(turns), "turn").withColumn(
        "turn", suffix_maxima
    )
    return materialize(updated_cuts.select(*cuts.columns))
