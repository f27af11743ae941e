"""Clustering and compression of vectors against plain versions that compare everything with everything."""

import hashlib

import numpy as np
import pytest
from tessera.llm.clustering import CentroidSearch, cluster_vectors
from tessera.llm.vector_codes import Encoder, compress_vectors

SCHEMA = "label int, vec_id bigint, embedding array<float>, cluster string, components int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors of 8 components: many ties, repeated rows, and every kind of unusable vector."""
    rng = np.random.default_rng(5)
    usable = [(i % 3 or None, i, (rng.integers(-3, 4, 8) / 256 + (i % 4)).tolist(), "x", 1) for i in range(300)]
    usable += usable[:20]
    odd = [None, [], [1.0] * 7, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [float("-inf")] + [0.0] * 7]
    return usable, [(1, 900 + i, v, None, None) for i, v in enumerate(odd)]


def plain_nearest(x, centres):
    apart = np.square(x[:, None] - centres[None]).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


def plain_round(x, centres):
    nearest = plain_nearest(x, centres)[0]
    return np.array([x[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centre for c, centre in enumerate(centres)])


def digest(values):
    return hashlib.sha256(",".join(str(int(v)) for v in np.ravel(values)).encode()).hexdigest()


def whole(usable):
    return np.array([r[1] for r in usable]), np.array([[int(np.floor(256 * v)) for v in r[2]] for r in usable])


def test_clusters_equal_plain_k_means(spark, rows):
    usable, odd = rows
    got = cluster_vectors(spark.createDataFrame(usable + odd, SCHEMA).repartition(3), dimensions=8, clusters=12, rounds=3)
    ids, x = whole(usable)
    drawn = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest(), x[i].tolist()))[:12]
    centres = x[drawn]
    for _ in range(3):
        centres = plain_round(x, centres)
    cluster, distance = plain_nearest(x, centres)
    want = [
        (int(i), int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), digest(centres[c])) for i, c, d in zip(ids, cluster, distance)
    ]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_codes_equal_plain_quantisation(spark, rows):
    usable, odd = rows
    got = compress_vectors(spark.createDataFrame(usable + odd, SCHEMA).repartition(3), dimensions=8, parts=4, entries=10)
    ids, x = whole(usable)
    first = x[np.argsort(ids, kind="stable")[:10]]
    codes, errors, books = [], 0, []
    for part in range(4):
        own, book = x[:, 2 * part : 2 * part + 2], first[:, 2 * part : 2 * part + 2]
        for _ in range(2):
            book = plain_round(own, book)
        code, error = plain_nearest(own, book)
        codes.append(code), books.append(book)
        errors = errors + error
    labels = np.array([r[0] or 0 for r in usable])
    want = [
        (int(i), "".join(f"{c[n]:02x}" for c in codes), int(errors[n]), int(errors[labels == labels[n]].sum()), digest(books)) for n, i in enumerate(ids)
    ]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_searches_are_exact_at_any_size_of_component():
    rng = np.random.default_rng(1)
    for scale in (1, 2, 50, 1 << 26):
        x, centres = rng.integers(-scale, scale + 1, (400, 4)), rng.integers(-scale, scale + 1, (64, 4))
        centres[40:] = centres[:24]
        want = plain_nearest(x, centres)
        for got in (CentroidSearch(centres).nearest(x), [a[:, 0] for a in Encoder(centres[None]).encode(x)]):
            assert (got[0] == want[0]).all() and (got[1] == want[1]).all()


def test_few_and_no_vectors(spark, rows):
    usable, odd = rows
    for operator in (cluster_vectors, compress_vectors):
        few = operator(spark.createDataFrame(usable[:3], SCHEMA), dimensions=8, **({"parts": 4} if operator is compress_vectors else {}))
        assert few.count() == 3
        assert operator(spark.createDataFrame(odd, SCHEMA)).count() == 0


def test_components_too_large_for_exact_distances_are_an_error(spark):
    with pytest.raises(Exception, match="component beyond"):
        cluster_vectors(spark.createDataFrame([(1, 1, [1e30] * 8, "", 1)], SCHEMA), dimensions=8, rounds=0).collect()
