"""Repeated passages against a plain version that looks every window up in a dictionary."""

import random

import pytest
from tessera.llm.suffix_dedup import drop_repeated_passages

LENGTH = 50


def plain(docs):
    texts = [(i, (t or "").encode()) for i, t in docs]
    first = {}
    for i, t in texts:
        for p in range(len(t) - LENGTH + 1):
            w = t[p : p + LENGTH]
            first[w] = min(first.get(w, i), i) if i is not None else first.get(w, float("inf"))
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for p in range(len(t) - LENGTH + 1):
            if i is not None and first[t[p : p + LENGTH]] < i:
                gone[p : p + LENGTH] = [True] * LENGTH
        spans = sum(g and not b for g, b in zip(gone, [False, *gone]))
        out.append((i, len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out, key=repr)


def made_up_documents():
    """Made-up texts that share whole copies, passages around the limit, and runs of one character."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéж") for _ in range(rng.randint(1, 7))) for _ in range(60)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [prose(n) for n in (7, 8, 9, 10, 12, 40)]
    docs = []
    for i in range(120):
        parts = [prose(rng.randint(0, 15)) for _ in range(4)]
        docs.append((i * 3 % 121, rng.choice(shared).join(parts)[rng.randint(0, 5) :]))
    docs += [(200 + i, docs[7][1]) for i in range(30)]
    docs += [(300, "-" * 500), (301, "-" * 49), (302, "x" + "-" * 50), (303, "=" * 30 + "-" * 900), (304, "ab" * 300), (305, "ba" * 300)]
    docs += [(400, None), (401, ""), (402, "x" * 49 + "é"), (None, docs[7][1]), (500, prose(3000)), (500, docs[7][1] + shared[5]), (501, shared[5])]
    docs += [(500, docs[7][1] + shared[5])]
    return docs


@pytest.mark.parametrize("partitions", [1, 7])
def test_removed_bytes_equal_a_plain_search(spark, partitions):
    docs = made_up_documents()
    table = spark.createDataFrame([(1, t, i, None) for i, t in docs], "start int, text string, doc_id bigint, doc string").repartition(partitions)
    got = sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in drop_repeated_passages(table).collect()), key=repr)
    assert got == plain(docs)


def test_no_documents(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
