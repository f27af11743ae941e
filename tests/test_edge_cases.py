"""Small hand-made inputs with known answers, one per parsing or evaluation rule.

Every line, id and score below is made up for the test.
"""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from tessera.operators import evaluation as EV
from tessera.operators import listening as LS
from tessera.operators import sampling as SP
from tessera.operators.cover import SOIL, WILDERNESS, decode_one_hot, parse_cover_lines


def lines_frame(spark, texts, file_name="f.txt"):
    return spark.createDataFrame(
        [(file_name, i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string"
    )


def test_play_line_rules(spark):
    texts = ["1 2 3", "1 2", "1 x 3", "1 2 3  ", " 1 2 3", "1  2 3", "1\t2\t3", "1 2 3\r", "1 2 3.0",
             "", "2147483648 1 1", "-5 +6 0", "007 8 -9"]
    got = {(r.line_no, r.user_id, r.artist_id, r.play_count) for r in LS.parse_play_lines(lines_frame(spark, texts)).collect()}
    assert got == {(1, 1, 2, 3), (4, 1, 2, 3), (12, -5, 6, 0), (13, 7, 8, -9)}
    rejected = {r.line_no for r in LS.play_rejects(lines_frame(spark, texts)).collect()}
    assert rejected == {2, 3, 5, 6, 7, 8, 9, 10, 11}


def test_repeated_chunks_count_once(spark):
    df = lines_frame(spark, ["1 2 3", "4 5 6"])
    assert LS.parse_play_lines(df.unionByName(df)).count() == 2


def test_longer_logs_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(LS, "LINES_PER_TASK", 10)
    df = lines_frame(spark, [f"{i} 2 3" for i in range(1000)])
    once = LS.distinct_lines(df.unionByName(df))
    assert once.rdd.getNumPartitions() == 201 and once.count() == 1000


def test_artist_line_rules(spark):
    texts = ["1\t Ann ", "2\tA\tB", "5\t", "7", "x\tBob", "2147483648\tBig", " 3\tLead", "4,Comma", "6\t\tPad\t\r"]
    got = {(r.artist_id, r.name) for r in LS.parse_artist_lines(lines_frame(spark, texts)).collect()}
    assert got == {(1, "Ann"), (2, "A\tB"), (5, ""), (6, "Pad")}


def test_alias_last_wins_and_one_hop(spark):
    aliases = LS.parse_alias_lines(lines_frame(spark, ["1\t9", "\t4", "1\t2", "2\t3", "", "x\t1", "8"]))
    assert {(r.alias_id, r.canonical_id) for r in aliases.collect()} == {(1, 2), (2, 3)}
    status = {r.line_no: r.status for r in LS.typed_alias_lines(lines_frame(spark, ["1\t9", "\t4", "", "x\t1", "8", "5\t6\t7"])).collect()}
    assert status == {1: "accepted", 2: "skipped", 3: "skipped", 4: "rejected", 5: "rejected", 6: "accepted"}
    plays = spark.createDataFrame([("f", 1, 10, 1, 5), ("f", 2, 10, 2, 5), ("f", 3, 10, 7, 5)],
                                  "file_name string, line_no bigint, user_id int, artist_id int, play_count int")
    out = sorted(r.artist_id for r in LS.canonicalize_plays(plays, aliases).collect())
    assert out == [2, 3, 7]


def test_user_auc_example(spark):
    pos = spark.createDataFrame([(1, 0.9), (1, 0.4), (2, 0.2), (3, 0.7)], "user_id int, score double")
    neg = spark.createDataFrame([(1, 0.4), (1, 0.1), (2, 0.5)], "user_id int, score double")
    per_user = {r.user_id: r.auc for r in EV.user_auc(pos, neg).collect()}
    assert per_user == {1: 0.75, 2: 0.0}
    assert EV.mean_auc(EV.user_auc(pos, neg)).first().mean_auc == pytest.approx(0.375)


def test_catalogue_auc_matches_pairs(spark):
    items = spark.createDataFrame([(a, float(s)) for a, s in [(1, 5), (2, 3), (3, 3), (4, 0), (5, 9)]], "artist_id int, score double")
    held = [(10, 1), (10, 1), (10, 2), (11, 5), (12, 1), (12, 2), (12, 3), (12, 4), (12, 5)]
    pos = spark.createDataFrame(held, "user_id int, artist_id int").join(items, "artist_id")
    got = {r.user_id: (r.n_pos, r.n_neg, r.auc) for r in EV.catalogue_user_auc(pos, items).collect()}
    scores = dict((a, s) for a, s in [(1, 5), (2, 3), (3, 3), (4, 0), (5, 9)])
    want = {}
    for u in {u for u, _ in held}:
        p = [scores[a] for uu, a in held if uu == u]
        n = [s for a, s in scores.items() if a not in {a for uu, a in held if uu == u}]
        if p and n:
            want[u] = (len(p), len(n), sum(x > y for x in p for y in n) / (len(p) * len(n)))
    assert got == want


def test_sampled_negatives_laws(spark):
    catalogue = spark.createDataFrame([(i,) for i in range(1, 21)], "artist_id int")
    held = spark.createDataFrame(
        [(1, a) for a in (1, 2, 3)] + [(2, a) for a in range(1, 21)] + [(3, 5), (3, 5)] + [(4, a) for a in range(1, 20)],
        "user_id int, artist_id int",
    )
    draws = SP.sample_negatives(held, catalogue, seed=7)
    rows = draws.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    assert 2 not in by_user  # holds every artist
    assert sorted(r.draw for r in by_user[1]) == [1, 2, 3]
    assert sorted(r.draw for r in by_user[3]) == [1]
    assert [r.artist_id for r in by_user[4]] == [20] * 19
    assert all(r.artist_id not in (1, 2, 3) for r in by_user[1])
    again = SP.sample_negatives(held, catalogue, seed=7).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_decode_one_hot_examples(spark):
    base = {c: 0 for c in WILDERNESS + SOIL}
    rows = [
        dict(base, plot_id=1, wilderness_area_2=1, cover_type=1),
        dict(base, plot_id=2, cover_type=2),
        dict(base, plot_id=3, wilderness_area_1=1, wilderness_area_2=1, soil_type_39=1, cover_type=3),
    ]
    df = spark.createDataFrame([Row(**r) for r in rows])
    got = {r.plot_id: (r.wilderness, r.soil) for r in decode_one_hot(df).collect()}
    assert got == {1: (2, -1), 2: (-1, -1), 3: (1, 39)}


def test_classification_metric_example(spark):
    pairs = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 2), (3, 2)], "label int, prediction int")
    counts = EV.confusion_counts(pairs)
    m = EV.classification_metrics(counts).first()
    assert m.rows == 5 and m.accuracy == pytest.approx(0.6) and m.weighted_f1 == pytest.approx(0.58)
    pc = {r.label: (r.precision, r.recall) for r in EV.per_class_metrics(counts, [1, 2, 3, 4]).collect()}
    assert pc[1] == pytest.approx((1.0, 2 / 3)) and pc[2] == pytest.approx((1 / 3, 1.0))
    assert pc[3] == (0.0, 0.0) and pc[4] == (0.0, 0.0)


def test_chance_accuracy_pairs_by_label(spark):
    train = spark.createDataFrame([(1,)] * 5 + [(2,)] * 3 + [(3,)] * 2, "c int")
    test = spark.createDataFrame([(1,), (3,)], "c int")
    r = EV.chance_accuracy(train, test, "c").first()
    assert r.accuracy == pytest.approx(0.35) and (r.train_rows, r.test_rows) == (10, 2)


def test_cover_line_parse(spark):
    ok = spark.createDataFrame([("1,2,3",), ("4.5,5,7",)], "value string")
    got = [(r.label, list(r.features)) for r in parse_cover_lines(ok).collect()]
    assert sorted(got) == [(2.0, [1.0, 2.0]), (6.0, [4.5, 5.0])]
    bad = spark.createDataFrame([("1,,3",), ("1,a,3",)], "value string")
    assert parse_cover_lines(bad, drop_malformed=True).count() == 0
    with pytest.raises(Exception):
        parse_cover_lines(bad).collect()


def test_every_user_gets_as_many_negatives_as_held_out_items(spark):
    catalogue = spark.createDataFrame([(i,) for i in range(200)], "artist_id int")
    held = {u: set(range(u, u + n)) for u, n in [(1, 199), (2, 1), (3, 190), (4, 100)]} | {5: set(range(200))}
    rows = spark.createDataFrame([(u, a) for u, items in held.items() for a in items], "user_id int, artist_id int")
    got = SP.sample_negatives(rows, catalogue, seed=3).collect()
    for user, items in held.items():
        mine = [r for r in got if r.user_id == user]
        assert sorted(r.draw for r in mine) == (list(range(1, len(items & set(range(200))) + 1)) if user != 5 else [])
        assert not {r.artist_id for r in mine} & items
    drawn = [r.artist_id for r in got if r.user_id == 4]
    free = set(range(200)) - held[4]
    assert len(set(drawn)) > 45 and abs(sum(drawn) / len(drawn) - sum(free) / len(free)) < 25  # spread over all free items


def test_chance_accuracy_of_billions_of_rows(spark):
    counts = spark.createDataFrame([(1, 4_000_000_000, 4_000_000_000)], "label int, _a long, _b long")
    from tessera.operators.evaluation import _wide

    assert int(counts.select(F.sum(_wide("_a") * _wide("_b"))).first()[0]) == 16 * 10**18
