"""Reproducible splits and negative sampling that never pass data through the driver."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.frames import prefix_below
from tessera.functions.hashing import md5_bucket, uniform_index


def hash_split(df: DataFrame, id_cols: list[str], cuts: list[tuple[int, str]], seed: int = 42, out: str = "split") -> DataFrame:
    """Label each row by the MD5 bucket (0-99) of its identity.

    ``cuts`` lists ``(upper_bound_exclusive, name)`` in increasing order, e.g.
    ``[(90, 'train'), (100, 'test')]``.  The label depends only on the row's
    identity, never on partitioning, order or engine.
    """
    bucket = md5_bucket(seed, [F.col(c) for c in id_cols], 100)
    label: Column | None = None
    for bound, name in cuts:
        label = F.when(bucket < bound, F.lit(name)) if label is None else label.when(bucket < bound, F.lit(name))
    return df.withColumn(out, label)


def index_catalogue(items: DataFrame, item_col: str = "artist_id") -> DataFrame:
    """Number distinct items 0..N-1 in id order as ``(item_col, idx)``.

    Uses a range-partitioned running count, so no single task ever holds the
    whole catalogue.
    """
    distinct = items.select(item_col).distinct().withColumn("_one", F.lit(1))
    ranked = prefix_below(distinct, item_col, "_one", out="idx")
    return ranked.select(item_col, F.col("idx").cast("bigint").alias("idx"))


def sample_negatives(
    held_out: DataFrame,
    catalogue_items: DataFrame,
    user_col: str = "user_id",
    item_col: str = "artist_id",
    seed: int = 42,
) -> DataFrame:
    """Per user, ``n`` uniform draws with replacement from the catalogue minus the user's ``n`` held-out items.

    ``held_out`` holds (user, item) rows; ``n`` counts the user's distinct
    items.  Users with ``n = N`` (the whole catalogue) get none; all others get
    exactly ``n``.

    Each held-out item supplies one draw: a hashed number r below N - n, which
    stands for the (r + 1)-th catalogue item that the user does not hold out.
    The number of held-out items before it turns r into a catalogue position.
    That number is a running count over (user, position), spread over all tasks
    by range partitioning, so a user with a third of all rows is no hot spot.

    Returns ``(user_col, draw, item_col)`` with draws 1 to n.
    """
    # Materialised once in the shared checkpoint folder: it is counted and joined twice.
    index = index_catalogue(catalogue_items, item_col).checkpoint()
    held = held_out.select(user_col, item_col).distinct().join(index, item_col)
    numbered = prefix_below(held.select(user_col, "idx", F.lit(1).alias("_one")), [user_col, "idx"], "_one", "_run")
    per_user = numbered.groupBy(user_col).agg(F.min("_run").alias("_start"), F.count("*").alias("_held"))
    items = numbered.join(per_user, user_col).select(
        user_col, "_start", (F.lit(index.count()) - F.col("_held")).alias("_free"), (F.col("_run") - F.col("_start")).alias("_k"), "idx"
    )
    # An item at place idx with k held-out ones before it has idx - k free ones before it.
    free_item = uniform_index(F.greatest("_free", F.lit(1)), F.lit(seed), F.col(user_col), F.col("_k"))
    item = F.struct((F.col("idx") - F.col("_k")).alias("_at"), F.lit(0).alias("_draws"), F.lit(1).alias("_one"))
    draw = F.struct(free_item.alias("_at"), F.lit(1).alias("_draws"), F.lit(0).alias("_one"))
    event = F.array(item, F.when(F.col("_free") > 0, draw))
    events = items.select(user_col, "_start", "_k", F.explode(event).alias("_e")).where("_e IS NOT NULL").select(user_col, "_start", "_k", "_e.*")
    placed = prefix_below(events, [user_col, "_at", "_draws", "_k"], "_one", "_before").where("_draws = 1")
    drawn = placed.select(user_col, (F.col("_k") + 1).cast("int").alias("draw"), (F.col("_at") + F.col("_before") - F.col("_start")).alias("idx"))
    return drawn.join(index, "idx").select(user_col, "draw", item_col)
