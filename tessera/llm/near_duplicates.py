"""SimHash near-duplicates: 64-bit fingerprints, and groups of documents a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from tessera.operators.components import connected_components
from tessera.llm.text import IS_SPACE, LOWER_ASCII, TextBytes, text_slices

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Fingerprints with an equal part that one task compares; a larger bucket is split by further equal parts.
BUCKET_ROWS = 50_000
# Node pairs and fingerprint pairs that a task holds at once.
_FRONTIER = 1 << 20
_TASK_ROWS = 1 << 20


def simhash(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Unsigned 64-bit SimHash of each text over its word shingles, repeats included.

    A-Z is lower-cased, words are joined by one space, and a shingle's hash is
    the XXH64 of its UTF-8 bytes.  A text with fewer words than a shingle has
    one shingle, and a null text or one without words has fingerprint zero.
    """
    text = TextBytes.of(texts)
    words = text.words()
    inside = ~IS_SPACE[text.data]
    keep = inside | np.concatenate([[False], inside[:-1]])  # each word and the one byte after it
    joined = np.where(inside, LOWER_ASCII[text.data], ord(" "))[keep].astype(np.uint8).tobytes()
    end = np.cumsum(words.end - words.start + 1) - 1
    start = end - (words.end - words.start)

    shingles = np.where(words.counts, np.maximum(words.counts - shingle_words + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    head = np.repeat(words.first[:-1] - first[:-1], shingles) + np.arange(first[-1])
    tail = np.minimum(head + shingle_words, np.repeat(words.first[1:], shingles)) - 1
    hashes = np.fromiter(
        (xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in zip(start[head].tolist(), end[tail].tolist())), np.uint64, first[-1]
    )

    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(shingles)
    if full.size:
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, first[full], axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > shingles[full, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            prints = pa.array(simhash(rows.column("text"), shingle_words).view(np.int64))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), prints], ["doc_id", "fingerprint"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Equal
    fingerprints are one node, so a mass of copies costs one row.  Texts that
    are null, empty or only white space share the fingerprint zero and link
    like any other.  A row without ``doc_id`` gets the component of the rows
    that have one, or null.  Repeated rows and extra columns change nothing.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL").checkpoint()
    found = connected_components(close_pairs(nodes, max_bits), "a", "b")
    named = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def close_pairs(nodes: DataFrame, max_bits: int = MAX_BITS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all ``nodes`` whose fingerprints are at most ``max_bits`` apart.

    Cut the 64 bits into ``max_bits + 1`` parts: two close fingerprints agree on
    at least one.  So each fingerprint goes, once per part and with that part
    moved to the front, to the bucket of its value there, and each bucket joins
    the binary trie of its other bits with itself.  Buckets that are too large
    for a task are dealt out again by the parts of the bits that remain; no pair
    is lost.  Pairs that connect nothing new inside a task are not returned.
    """
    parts = max_bits + 1
    rows, fixed, settled = nodes.select("node", F.col("fingerprint").alias("bits"), F.lit(0).alias("part")), 0, None
    while True:
        rest = 64 - fixed
        width = rest // parts
        turned = [
            F.struct((F.col("part") * parts + k).alias("part"), _turn(F.col("bits"), rest, width * k).alias("bits")) for k in range(parts)
        ]
        fixed += width
        rows = rows.select("node", F.explode(F.array(*turned)).alias("to")).select("node", "to.part", "to.bits")
        rows = rows.withColumn("bucket", F.shiftrightunsigned("bits", 64 - fixed))
        large = rows.groupBy("part", "bucket").count().where(F.col("count") > bucket_rows).select("part", "bucket").checkpoint()
        last = (64 - fixed) // parts < 4 or large.isEmpty()
        done = rows if last else rows.join(large, ["part", "bucket"], "left_anti")
        links = _join_tries(done, fixed, max_bits)
        settled = links if settled is None else settled.union(links)
        if last:
            return settled
        rows = rows.join(large, ["part", "bucket"], "left_semi").select("node", "bits", "part")


def _turn(bits, rest: int, by: int):
    """Rotate the lowest ``rest`` bits left by ``by``."""
    if not by:
        return bits
    if rest == 64:
        return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by))
    mask = F.lit((1 << rest) - 1)
    low = bits.bitwiseAND(mask)
    turned = F.shiftleft(low, by).bitwiseOR(F.shiftrightunsigned(low, rest - by)).bitwiseAND(mask)
    return bits.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(turned)


def _join_tries(rows: DataFrame, fixed: int, max_bits: int) -> DataFrame:
    """Join every bucket's trie with itself, whole buckets to a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= _TASK_ROWS:
                table = pa.Table.from_batches(held)
                part, bucket = (table.column(c).to_numpy() for c in ("part", "bucket"))
                open_from = int(np.argmax((part == part[-1]) & (bucket == bucket[-1])))  # the last bucket may go on
                yield from links(table.slice(0, open_from))
                held = table.slice(open_from).to_batches()
        if held:
            yield from links(pa.Table.from_batches(held))

    def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if table.num_rows:
            part, bits = table.column("part").to_numpy(), table.column("bits").to_numpy().view(np.uint64)
            order = np.lexsort((bits, part))
            root = trie_self_join(bits[order], part[order], fixed, max_bits)
            joined = np.flatnonzero(root != np.arange(len(root)))
            node = table.column("node").take(pa.array(order))
            ends = [node.take(pa.array(x)).combine_chunks() for x in (joined, root[joined])]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    kind = rows.schema["node"].dataType
    sorted_rows = rows.repartition("part", "bucket").sortWithinPartitions("part", "bucket")
    return sorted_rows.mapInArrow(run, T.StructType([T.StructField(c, kind) for c in ("a", "b")]))


def trie_self_join(bits: np.ndarray, part: np.ndarray, fixed: int, max_bits: int) -> np.ndarray:
    """For every fingerprint the first one (by position) that it connects to over close pairs.

    ``bits`` is sorted within ``part``.  A trie node is the range of positions
    that share a prefix.  Starting from the nodes at depth ``fixed`` paired with
    themselves, pairs of nodes go down one bit at a time; the pair's count of
    differing bits grows where the two take different branches, and a pair
    beyond ``max_bits`` is dropped with everything below it.
    """
    root = np.arange(len(bits))
    prefix = bits >> np.uint64(64 - fixed)
    lo = np.flatnonzero(np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])]))
    hi = np.append(lo[1:], len(bits))
    ones: dict[int, np.ndarray] = {}
    stack = [(fixed, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
    while stack:
        depth, a, a_end, b, b_end, differ = stack.pop()
        if len(a) > _FRONTIER:
            half = len(a) // 2
            stack += [(depth, *(x[s] for x in (a, a_end, b, b_end, differ))) for s in (slice(half), slice(half, None))]
            continue
        few = (a_end - a) * (b_end - b) <= 64 if depth < 64 else np.ones(len(a), bool)
        _connect(root, bits, a[few], a_end[few], b[few], b_end[few], max_bits)
        a, a_end, b, b_end, differ = (x[~few] for x in (a, a_end, b, b_end, differ))
        if not len(a):
            continue
        if depth not in ones:
            ones[depth] = np.concatenate([[0], np.cumsum((bits >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = a_end - (ones[depth][a_end] - ones[depth][a]), b_end - (ones[depth][b_end] - ones[depth][b])
        both = a != b  # of a node paired with itself, one of the two mixed pairs is enough
        down = [
            (a, a_mid, b, b_mid, differ),
            (a_mid, a_end, b_mid, b_end, differ),
            (a, a_mid, b_mid, b_end, differ + 1),
            tuple(x[both] for x in (a_mid, a_end, b, b_mid, differ + 1)),
        ]
        pairs = [np.concatenate(x) for x in zip(*down)]
        left = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= max_bits)
        stack.append((depth + 1, *(x[left] for x in pairs)))
    return root


def _connect(root, bits, a, a_end, b, b_end, max_bits) -> None:
    """Compare all fingerprints of small node pairs and join the roots of the close ones."""
    size = (a_end - a) * (b_end - b)
    for at in np.split(np.arange(len(a)), np.searchsorted(np.cumsum(size), np.arange(_FRONTIER, size.sum(), _FRONTIER))):
        n = size[at]
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        wide = np.repeat((b_end - b)[at], n)
        x, y = np.repeat(a[at], n) + k // wide, np.repeat(b[at], n) + k % wide
        near = (x != y) & (np.bitwise_count(bits[x] ^ bits[y]) <= max_bits)
        x, y = x[near], y[near]
        while x.size:
            rx, ry = root[x], root[y]
            apart = rx != ry
            x, y, rx, ry = x[apart], y[apart], rx[apart], ry[apart]
            np.minimum.at(root, np.maximum(rx, ry), np.minimum(rx, ry))
            while not np.array_equal(up := root[root], root):
                root[:] = up
