"""Matrix factorisation by alternating least squares (Zhou et al., 2008), keyed by original ids.

A model is a DataFrame with ``MODEL_SCHEMA``, so it is saved, loaded and joined like any table.
An id's optimal factors depend on its ratings only through a few sums. Tasks compute partial sums,
so even a hot key with a third of all ratings is solved exactly without moving them to one task.

The ratings are shuffled only twice: into buckets by user, and into buckets by business. In each
half-iteration, a factor vector is sent once, without its id, to each bucket that needs it (see
``solver``).
"""

from functools import partial, reduce
from itertools import cycle, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.arguments import require_at_least
from starsift.functions.numbers import is_finite
from starsift.operators.ratings.solver import MESSAGE_SCHEMA, AlsSolver, pack_bucket
from starsift.plans.buckets import (
    Bucketed,
    find_bucket_labels,
    create_bucket_session,
    materialize_bucketed,
    with_bucket,
)
from starsift.plans.checkpoints import (
    drop_materialized,
    materialize,
    read_in_session,
    row_count,
)
from starsift.plans.joins import find_hot_keys, lookup
from starsift.plans.tasks import run_concurrently, task_count

ENTITY_KINDS = ("user", "business")
PAIR_KEY = ["user_id", "business_id"]
MODEL_SCHEMA = "kind string, entity_id string, n_ratings bigint, factors array<double>"
# Half-iterations between checkpoints. This limits recomputation after an executor is lost.
MAX_CHAINED_STEPS = 10
RATINGS_PER_TASK = 25_000
# Gauss-Jordan elimination on an augmented matrix. The matrix of the normal equations is
# positive definite, so no pivoting is needed.
_GAUSS_JORDAN_SQL = """aggregate(
    sequence(0, {rank} - 1),
    {equations},
    (m, p) -> transform(m, (own, i) -> zip_with(
        own, m[p], (x, y) -> if(i = p, y / m[p][p], x - own[p] * y / m[p][p])
    )),
    m -> transform(m, own -> own[{rank}])
)"""


class TrainingSet(NamedTuple):
    """Training ratings bucketed by user id and by business id, with their original session."""

    buckets: dict[str, Bucketed]
    labels: list[int]
    spark: SparkSession


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return ratings with non-null ids and finite stars, keeping duplicates."""
    return (
        ratings.select(*PAIR_KEY, "stars")
        .dropna(subset=PAIR_KEY)
        .where(is_finite("stars"))
    )


def prepare_training(ratings: DataFrame) -> TrainingSet:
    """Bucket and materialize the ratings once for reuse across multiple fits."""
    spark = ratings.sparkSession
    valid_df = materialize(filter_valid_ratings(ratings))
    # Limit the bucket count: each extra bucket is another possible destination for every vector.
    cores = spark.sparkContext.defaultParallelism
    session = create_bucket_session(
        spark, task_count(spark, row_count(valid_df), RATINGS_PER_TASK, cores)
    )
    labels, bucketed_df = find_bucket_labels(session), read_in_session(
        session, valid_df
    )
    hot_keys = {column: find_hot_keys(bucketed_df, [column]) for column in PAIR_KEY}
    for column in PAIR_KEY:
        bucketed_df = with_bucket(bucketed_df, column, hot_keys[column], labels)
    if any(keys is not None for keys in hot_keys.values()):
        bucketed_df = materialize(bucketed_df)

    def build_buckets(id_col: str, partner_col: str) -> Bucketed:
        return Bucketed(
            materialize_bucketed(_pack_ratings(bucketed_df, id_col, partner_col)),
            hot_keys[id_col] is not None,
        )

    buckets = run_concurrently(
        session,
        partial(build_buckets, *PAIR_KEY),
        partial(build_buckets, *PAIR_KEY[::-1]),
    )
    drop_materialized(bucketed_df)
    drop_materialized(valid_df)
    return TrainingSet(dict(zip(ENTITY_KINDS, buckets)), labels, spark)


def fit_als(
    ratings: DataFrame | TrainingSet,
    rank: int = 2,
    max_iter: int = 15,
    reg: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Fit ``rank`` factors per user and business, with regularisation ``reg`` per rating."""
    require_at_least(1, rank=rank, max_iter=max_iter)
    require_at_least(1e-9, reg=reg)
    training_set = (
        ratings if isinstance(ratings, TrainingSet) else prepare_training(ratings)
    )
    solver = AlsSolver(rank, reg, training_set.labels)
    message_schema = from_arrow_schema(MESSAGE_SCHEMA)
    users, businesses = (training_set.buckets[kind].rows for kind in ENTITY_KINDS)

    def run_half_iteration(ids: DataFrame, messages: DataFrame) -> DataFrame:
        cogrouped = _cogroup_with_messages(ids.drop(*PAIR_KEY), messages)
        return cogrouped.applyInArrow(
            lambda bucket, incoming: solver.step(bucket, incoming), message_schema
        )

    initial_factors = users.select(
        "bucket", "place", "routes", _init_random_factors("user_id", rank, seed)
    )
    messages = initial_factors.groupBy("bucket").applyInArrow(
        lambda bucket: solver.start(bucket), message_schema
    )
    n_steps, checkpoint = 2 * (max_iter - 1), None
    for step, ids in enumerate(islice(cycle([businesses, users]), n_steps), start=1):
        messages = run_half_iteration(ids, messages)
        if (n_steps - step) % MAX_CHAINED_STEPS == 0:
            prev_checkpoint = checkpoint
            checkpoint = materialize(messages)
            messages = checkpoint
            drop_materialized(prev_checkpoint)
    user_factors = _solve_factors(
        solver, users, "user", run_half_iteration(businesses, messages)
    )
    fitted = user_factors.union(
        _solve_factors(solver, businesses, "business", messages)
    )
    if any(bucketed.any_hot for bucketed in training_set.buckets.values()):
        prev_checkpoint = checkpoint
        checkpoint = materialize(fitted)
        drop_materialized(prev_checkpoint)
        solved_df = checkpoint.where("share IS NULL").drop("share")
        partials_df = checkpoint.dropna(subset="share")
        hot_key_groups = partials_df.groupBy("kind", "entity_id")
        fitted = solved_df.union(
            hot_key_groups.applyInArrow(
                lambda group: solver.merge(group), solved_df.schema
            )
        )
    model = materialize(fitted.drop("share"))
    drop_materialized(checkpoint)
    return read_in_session(training_set.spark, model)


def fold_in_new_ids(
    model: DataFrame, ratings: DataFrame, reg: float = 0.2
) -> DataFrame:
    """Extend the model with new ids that share a rating with a trained id, flagged as ``added``.

    New ids get the least-squares factors for those ratings. Existing factors are unchanged.
    """
    require_at_least(1e-9, reg=reg)
    rank = model.agg(F.max(F.size("factors"))).first()[0] or 1
    joined = valid_df = filter_valid_ratings(ratings)
    for kind in ENTITY_KINDS:
        joined = lookup(
            joined,
            select_factors(model, kind),
            f"{kind}_id",
            "left",
            keys_like=valid_df,
        )
    partially_matched = materialize(
        joined.where(F.isnull("user_factors") != F.isnull("business_factors"))
    )

    parts = [model.withColumn("added", F.lit(False))]
    for fixed_kind, target_kind in (ENTITY_KINDS, ENTITY_KINDS[::-1]):
        usable_ratings = partially_matched.dropna(subset=f"{fixed_kind}_factors")
        new_rows = _to_model_rows(
            _fit_least_squares(usable_ratings, fixed_kind, target_kind, rank, reg),
            target_kind,
        )
        parts.append(new_rows.withColumn("added", F.lit(True)))
    extended = reduce(DataFrame.unionByName, parts)
    return extended.select("kind", "entity_id", "added", "n_ratings", "factors")


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved model from Parquet."""
    return spark.read.schema(MODEL_SCHEMA).parquet(str(path))


def select_factors(model: DataFrame, kind: str) -> DataFrame:
    """Return ``user_id, user_factors`` or ``business_id, business_factors``, as per ``kind``."""
    factors = model.where(F.col("kind") == kind).select("entity_id", "factors")
    return factors.toDF(f"{kind}_id", f"{kind}_factors")


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two array columns."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def score_pairs(
    model: DataFrame, pairs: DataFrame, keep_cold: bool = False
) -> DataFrame:
    """Add ``model_score``. Cold-start pairs are dropped, or scored null with ``keep_cold``."""
    scored = pairs
    for kind in ENTITY_KINDS:
        how = "left" if keep_cold else "inner"
        scored = lookup(
            scored, select_factors(model, kind), f"{kind}_id", how, keys_like=pairs
        )
    score = dot("user_factors", "business_factors")
    return scored.select(*pairs.columns, score.alias("model_score"))


def _pack_ratings(bucketed_df: DataFrame, id_col: str, partner_col: str) -> DataFrame:
    """Pack the ratings into one row per bucket and ``id_col`` value."""
    schema = (
        f"bucket int, id {bucketed_df.schema[id_col].dataType.simpleString()}, hot_no bigint, place int,"
        " slots array<int>, stars array<double>, routes array<int>"
    )
    ratings = bucketed_df.selectExpr(
        f"{id_col}_bucket",
        id_col,
        f"{id_col}_hot_no",
        partner_col,
        f"{partner_col}_bucket",
        "double(stars)",
    ).toDF("bucket", "id", "hot_no", "partner", "partner_bucket", "stars")
    return (
        ratings.groupBy("bucket")
        .applyInArrow(pack_bucket, schema)
        .withColumnRenamed("id", id_col)
    )


def _cogroup_with_messages(ids: DataFrame, messages: DataFrame) -> PandasCogroupedOps:
    """Cogroup each bucket with its incoming messages.

    Aliasing assigns new expression ids, which disambiguates repeated scans within one query.
    """
    aliased = ids.select(*[F.col(name).alias(name) for name in ids.columns])
    return aliased.groupBy("bucket").cogroup(messages.groupBy("bucket"))


def _solve_factors(
    solver: AlsSolver, ids: DataFrame, kind: str, messages: DataFrame
) -> DataFrame:
    entities = ids.drop("routes").withColumnRenamed(f"{kind}_id", "entity_id")
    id_type = entities.schema["entity_id"].dataType.simpleString()
    schema = (
        f"entity_id {id_type}, n_ratings bigint, factors array<double>, share binary"
    )
    fitted = _cogroup_with_messages(entities, messages).applyInArrow(
        lambda bucket, incoming: solver.finish(bucket, incoming), schema
    )
    return fitted.select(F.lit(kind).alias("kind"), "*")


def _init_random_factors(column: str, rank: int, seed: int) -> Column:
    """Initialise factors from id hashes. The first starts near 1 to model the mean rating."""
    random_values = (
        F.xxhash64(F.lit(seed), F.lit(i), column) / 2.0**64 for i in range(rank)
    )
    return F.array(next(random_values) + 1, *random_values).alias("factors")


def _fit_least_squares(
    ratings: DataFrame, fixed_kind: str, target_kind: str, rank: int, reg: float
) -> DataFrame:
    """Compute ``n_ratings`` and factors per ``target_kind`` id from the ``fixed_kind`` factors."""
    values = [*(f"{fixed_kind}_factors[{i}]" for i in range(rank)), "stars"]

    def build_equation(i: int) -> list[str]:
        sums = [
            f"sum({values[min(i, j)]} * {values[max(i, j)]})" for j in range(rank + 1)
        ]
        sums[i] = f"({sums[i]} + {reg}D * count(*))"
        return sums

    factors = _solve_normal_equations([build_equation(i) for i in range(rank)]).alias(
        f"{target_kind}_factors"
    )
    return ratings.groupBy(f"{target_kind}_id").agg(
        F.count("*").alias("n_ratings"), factors
    )


def _solve_normal_equations(equations: list[list[str]]) -> Column:
    """Solve a 2x2 system in closed form, and any other by Gauss-Jordan elimination.

    Spark can generate code for the closed form, but has to interpret the elimination.
    """
    if len(equations) == 2:
        (a, b, p), (c, d, q) = equations
        determinant = f"({a} * {d} - {b} * {c})"
        x_numerator = f"({p} * {d} - {b} * {q})"
        y_numerator = f"({a} * {q} - {p} * {c})"
        return F.expr(
            f"array({x_numerator} / {determinant}, {y_numerator} / {determinant})"
        )
    rows = ", ".join(f"array({', '.join(row)})" for row in equations)
    return F.expr(
        _GAUSS_JORDAN_SQL.format(rank=len(equations), equations=f"array({rows})")
    )


def _to_model_rows(vectors: DataFrame, kind: str) -> DataFrame:
    return vectors.select(F.lit(kind), "*").toDF(
        "kind", "entity_id", "n_ratings", "factors"
    )
