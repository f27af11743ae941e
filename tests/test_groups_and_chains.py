"""Record groups, alias chains and per-user AUC on small tables made up for the tests."""

import pytest

from tessera.operators import evaluation as EV
from tessera.operators import listening as LS
from tessera.plans import listening


def test_alias_chains_end_or_loop(spark):
    pairs = [(1, 2), (2, 3), (4, 4), (5, 6), (6, 5), (7, 5)] + [(100 + i, 101 + i) for i in range(20)]
    got = {r.alias_id: (r.final_id, r.hops) for r in LS.resolve_alias_chains(spark.createDataFrame(pairs, "alias_id int, canonical_id int")).collect()}
    want = {1: (3, 2), 2: (3, 1), 4: (4, 0), 5: (None, None), 6: (None, None), 7: (None, None)}
    assert got == want | {100 + i: (120, 20 - i) for i in range(20)}


def test_auc_takes_no_join_on_users(spark):
    sides = [spark.createDataFrame(r, "user_id long, score double") for r in ([(1, 3.0), (1, 1.0), (2, 5.0)], [(1, 1.0), (1, 0.0), (3, 1.0)])]
    auc = EV.user_auc(*sides)
    assert [tuple(r) for r in auc.collect()] == [(1, 2, 2, 0.75)]


def test_skewed_auc_against_plain_counts(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/scored_plays.parquet").where("score IS NOT NULL AND NOT isnan(score)").toPandas()
    got = {r.user_id: r.auc for r in listening.skewed_user_auc(spark, tiny).collect()}
    want = {}
    for user, own in rows.groupby("user_id"):
        held, other = own.score[own.held_out].to_numpy(), own.score[~own.held_out].to_numpy()
        if len(held) and len(other):
            want[user] = (held[:, None] > other).mean()
    assert got == pytest.approx(want)
