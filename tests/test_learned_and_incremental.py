"""Jobs that learn, resample or keep a result current, against plain versions of the same work."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from oracle import check, duck
from pyspark.sql import functions as F

from tessera.operators import evaluation as EV
from tessera.operators import listening as LS
from tessera.plans import listening, streams, streams_sql
from tessera.streaming.sessions import event_sessions, start_event_sessions


@pytest.mark.parametrize("users", [400, 1, 0])
def test_interval_of_the_mean(spark, users):
    auc = np.random.default_rng(1).beta(5, 2, users)
    rows = spark.createDataFrame([(i, float(a)) for i, a in enumerate(auc)], "user_id int, auc double")
    got = EV.mean_auc_interval(rows.repartition(3), seed=7).first()
    assert got == EV.mean_auc_interval(rows.orderBy(F.desc("auc")).coalesce(1), seed=7).first()
    assert got.users == users
    if not users:
        assert got.mean_auc is got.low is got.high is None
    elif users == 1:
        assert got.low == got.high == got.mean_auc
    else:
        e = auc.std(ddof=1) / users**0.5
        assert abs(got.mean_auc - auc.mean()) < 1e-12
        assert abs(got.low - (auc.mean() - 1.96 * e)) < 0.5 * e and abs(got.high - (auc.mean() + 1.96 * e)) < 0.5 * e


def test_interval_of_stored_scores(spark, tiny):
    row = listening.auc_confidence(spark, tiny).first()
    assert row.low < row.mean_auc < row.high and row.users == listening.skewed_user_auc(spark, tiny).count()


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :] or a == b


def test_alias_candidates_equal_a_comparison_of_all_names(spark):
    # Made-up names that differ by one or two characters, with shared names, several names per artist and one long name.
    rng = random.Random(4)
    names = []
    for i in range(300):
        name = list(rng.choice(["Ann Lee", "The  Owls", "aabbaabb", "Жанна Д", "short", "n" * 300]))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(name))
            name[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "É"])
        names.append((rng.randint(1, 250), "".join(name)))
    plays = {i: rng.randint(0, 5) for i in range(1, 200)}
    clean = {(i, " ".join(n.split()).lower() if n.strip() == n else n.lower().replace("  ", " ")) for i, n in names}
    clean = {(i, n) for i, n in clean if len(n) >= 6}
    rank = lambda i: (plays.get(i, 0), -i)
    want = []
    for i in {i for i, _ in clean}:
        alike = {j for k, n in clean if k == i for j, other in clean if j != i and one_edit(n, other)}
        best = max(alike, key=rank, default=i)
        if rank(best) > rank(i):
            want.append((i, best, plays.get(i, 0), plays.get(best, 0)))
    got = LS.alias_candidates(spark.createDataFrame(names, "artist_id int, name string"), spark.createDataFrame([*plays.items()], "artist_id int, total_plays bigint"))
    assert sorted(map(tuple, got.collect())) == sorted(want) and want


def test_alias_candidates_of_very_long_names(spark):
    # Made-up names of 60,000 characters: their keys must not take up the square of that.
    name = "".join(random.Random(5).choices("abcdef ", k=60_000)).strip()
    names = [(1, name), (2, name[:30_000] + name[30_001:]), (3, name[:500] + "x" + name[501:]), (4, name[1:-1])]
    artists = spark.createDataFrame([(i, " ".join(n.split())) for i, n in names], "artist_id int, name string")
    got = LS.alias_candidates(artists, spark.createDataFrame([(1, 9)], "artist_id int, total_plays bigint"))
    assert sorted(map(tuple, got.collect())) == [(2, 1, 0, 9), (3, 1, 0, 9)]


def test_sessions_of_all_events(spark, tiny):
    check(streams.event_sessions(spark, tiny), duck(tiny), streams_sql.EVENT_SESSIONS_SQL)


def test_sessions_whatever_the_order_and_batches(spark, tmp_path):
    start = datetime(2026, 1, 1, 10)
    minutes = [0, 20, 50, 50, 79, 200, 229, 171, 141]
    events = [(i, 7, start + timedelta(minutes=t)) for i, t in enumerate(minutes)]
    events += [events[0], (99, None, start), (98, 7, None)]
    random.Random(1).shuffle(events)
    inbox, out = str(tmp_path / "in"), str(tmp_path / "out")
    schema = "event_id bigint, user_id bigint, ts timestamp_ntz"
    for part in (events[:7], events[7:], events[:2]):
        spark.createDataFrame(part, schema).repartition(3).write.mode("append").parquet(inbox)
        lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        start_event_sessions(lines, out, f"{out}/progress", merge_every=2).awaitTermination()
    at = lambda t: start + timedelta(minutes=t)
    got = sorted(map(tuple, event_sessions(spark, out).collect()))
    assert got == [(7, at(0), at(20), 2), (7, at(50), at(79), 3), (7, at(141), at(141), 1), (7, at(171), at(229), 3)]
