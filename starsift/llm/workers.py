"""Cache expensive objects in each Python worker so they are reused across tasks."""

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from starsift.llm.arrays import release_memory
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

T = TypeVar("T")


def per_worker(
    spark: SparkSession, build: Callable[[Any], T], source: Any
) -> Callable[[], T]:
    """Return a getter that lazily evaluates ``build(source)`` once per Python worker.

    ``source`` is broadcast, so executors do not need the files it was read from. The built object
    is cached inside the broadcast value, which a worker retains for as long as its tasks use it.
    """
    # Import locally: this module is pickled with its tasks, and checkpoints is driver-only.
    from starsift.plans.checkpoints import scratch_broadcast

    broadcast_state = scratch_broadcast(spark, {"source": source})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(state["source"])
            release_memory()
        return state["built"]

    return get_or_create
