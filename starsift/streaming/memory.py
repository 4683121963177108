"""New-user detection using Spark's keyed state.

Each micro-batch looks up only its own users in the state store, so its cost does not depend on the
number of users seen so far. The state is an aggregation, which unlike ``dropDuplicates`` combines a
hot user's rows before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans.checkpoints import materialize
from starsift.streaming.feeds import Feed, run_foreach_batch, with_numeric_seq


def run_foreach_batch_with_new_users(
    stream: Feed,
    checkpoint: str,
    process_batch: Callable[[DataFrame, DataFrame, int], object],
    settings: dict,
    events: DataFrame | None = None,
) -> None:
    """Call ``process_batch(batch_df, new_users, version)`` for each micro-batch.

    ``batch_df`` holds the batch's ``events`` (by default all stream rows) with a non-null user.
    ``new_users`` holds each ``user_id`` among them that no earlier micro-batch contained.
    """
    user_events = (stream.rows if events is None else events).filter(
        F.isnotnull("user_id")
    )
    # A user is new if their cumulative row count minus their count in this micro-batch is zero.
    decrements = user_events.select(
        "user_id", F.lit(-1).alias("count"), F.struct("*").alias("row")
    )
    combined = decrements.unionByName(
        user_events.groupBy("user_id").count(), allowMissingColumns=True
    )

    def handle_batch(changes: DataFrame, version: int) -> None:
        changes = materialize(changes)
        prior_counts = changes.groupBy("user_id").agg(F.sum("count").alias("n_earlier"))
        batch_df = with_numeric_seq(
            changes.dropna(subset="row").select("row.*"), version
        )
        process_batch(
            batch_df, prior_counts.filter("n_earlier = 0").select("user_id"), version
        )

    run_foreach_batch(stream, checkpoint, handle_batch, combined, settings)
