"""Substring dedup: passages that an earlier document holds already are cut out, byte by byte.

A suffix array of the corpus would rank every position by what follows it, by
sorting (rank, next rank) pairs for prefixes that double in length, and would
leave out positions once their rank is unique.  Here the prefixes grow in the
same way, up to the length that matters, but neighbouring positions share a row:

* A *window* is a run of ``length`` bytes.  Windows in a row whose least hashed
  ``GROWTH[0]``-gram is the same one form a *stretch*, about 20 windows long.
* Spark sorts the stretches by the rank of that gram, then by the hash of all
  their bytes, then by document.  A stretch whose bytes stand in an earlier
  document too is cut out as a whole.  One whose gram is unique is done.
* What is left shares a gram with other texts but not all of its bytes.  It goes
  on to the next round with longer grams, and so with shorter stretches.  In
  the last round the gram is the whole window, which settles all that is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import TextBytes, mix, text_slices
from tessera.session import freed_shuffles, run_folder

# Bytes that a passage needs to count as repeated.
LENGTH = 50
# Length of the grams in each round before the last.
GROWTH = (16, 40)

# What a round finds out about a stretch.
_REPEATED, _GOES_ON, _OPEN, _EDGE = range(4)
_STRETCH = "rank bigint, context bigint, doc bigint, text_key int, start int, windows int"
_FOUND = f"finding int, {_STRETCH}"


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``text_key``, ``start`` and ``end``: runs of bytes that stand in a document with a smaller id too.

    Every run is made of windows of ``length`` bytes, and runs may overlap.
    ``text_key`` is a hash of the text; it tells rows apart that share an id.  Ids are whole numbers.  Null texts, texts shorter
    than ``length`` bytes and rows without an id have no runs.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "passages")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc"), _text_key().alias("text_key"), F.col("text").cast("binary").alias("text"))
    source, found = texts.withColumn("start", F.lit(0)), []
    with freed_shuffles(spark):
        for number, gram in enumerate((*[g for g in GROWTH if g < length], length)):
            if number:
                _pieces(texts, found[-1], length).write.parquet(f"{folder}/pieces{number}")
                source = spark.read.parquet(f"{folder}/pieces{number}")
            found.append(_round(source, gram, length, f"{folder}/round{number}"))
        runs = reduce(DataFrame.union, (f.where(f"finding = {_REPEATED}").drop("finding") for f in found))
        runs.selectExpr("doc AS doc_id", "text_key", "start", f"start + windows + {length - 1} AS end").write.parquet(f"{folder}/runs")
    return spark.read.parquet(f"{folder}/runs")


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` for every row of ``docs``.

    ``kept`` has the text's bytes without those that :func:`repeated_passages`
    names, ``n_spans`` the number of gaps that were cut.  A cut may fall inside a
    character, so ``kept`` is binary.  Null texts count as empty; rows without an
    id stay whole.  Rows with the same id never cut each other.
    """
    runs = repeated_passages(docs, length).groupBy(F.col("doc_id").alias("doc"), F.col("text_key").alias("key"))
    runs = runs.agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), _text_key().alias("text_key"))
    joined = text.join(runs, (F.col("doc_id") == F.col("doc")) & (F.col("text_key") == F.col("key")), "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(_cut, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _text_key():
    return F.hash(F.coalesce("text", F.lit("")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts, runs = batch.column("text").to_pylist(), batch.column("runs")
        removed, spans, kept = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), list(texts)
        bounds, inner = runs.offsets.to_numpy(), runs.values
        start, end = (inner.field(k).to_numpy() for k in ("start", "end"))
        for i in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[i], bounds[i + 1])
            change = np.zeros(len(texts[i]) + 1, np.int64)
            np.add.at(change, start[own], 1)
            np.add.at(change, end[own], -1)
            gone = np.cumsum(change)[:-1] > 0
            removed[i], spans[i] = gone.sum(), np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
            kept[i] = np.frombuffer(texts[i], np.uint8)[~gone].tobytes()
        sizes = pc.binary_length(batch.column("text")).cast(pa.int64())
        columns = [batch.column("doc_id"), sizes, pa.array(removed), pa.array(spans), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _pieces(texts: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """The bytes of the stretches that go on, with their place in the text."""
    places = found.where(f"finding = {_GOES_ON}").groupBy(F.col("doc").alias("of"), F.col("text_key").alias("key"))
    places = places.agg(F.collect_list(F.struct("start", "windows")).alias("places"))
    joined = texts.join(places, (F.col("doc") == F.col("of")) & (F.col("text_key") == F.col("key")))
    piece = F.transform("places", lambda p: F.struct(p["start"].alias("start"), F.substring("text", p["start"] + 1, p["windows"] + length - 1).alias("text")))
    return joined.select("doc", "text_key", F.inline(piece))


def _round(source: DataFrame, gram: int, length: int, out: str) -> DataFrame:
    """Sort the stretches of all texts in ``source`` and write what that shows about each, but for those that are unique."""
    spark = source.sparkSession
    stretches = source.select("doc", "text_key", "start", "text").mapInArrow(lambda b: _stretches(b, gram, length), _STRETCH)
    keys = ["rank", "context", "doc", "text_key", "start"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = stretches.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).mapInArrow(lambda b: _compare(b, gram == length), _FOUND)
    ranked.write.parquet(f"{out}/sorted")
    ranked = spark.read.schema(ranked.schema).parquet(f"{out}/sorted")

    # A task cannot see whether its first stretches go on from the one before. Each names the first document of its first
    # and last ones; these few rows, two for each task, settle all that are open.
    firsts = ranked.where(f"finding = {_EDGE}").groupBy("rank", "context").agg(F.min("doc").alias("first_doc"))
    settled = F.when(F.col("doc") > F.col("first_doc"), _REPEATED).otherwise(_GOES_ON).alias("finding")
    opened = ranked.where(f"finding = {_OPEN}").join(F.broadcast(firsts), ["rank", "context"])
    opened.select(settled, "doc", "text_key", "start", "windows").write.parquet(f"{out}/opened")
    known = ranked.where(f"finding < {_OPEN}").select("finding", "doc", "text_key", "start", "windows")
    return known.union(spark.read.schema(known.schema).parquet(f"{out}/opened"))


def _hashes(text: TextBytes, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from every position on."""
    blocks = text.blocks[: len(text.data) - 7]
    size = max(0, len(blocks) - (gram - 8))
    h = np.zeros(size, np.uint64)
    for at in (*range(0, gram - 8, 8), gram - 8):
        h = mix(h ^ blocks[at : at + size])
    return h


def _stretches(batches: Iterator[pa.RecordBatch], gram: int, length: int) -> Iterator[pa.RecordBatch]:
    reach = length - gram + 1
    for batch in text_slices(batches):
        text = _joined(batch.column("text"))
        begin = text.offsets[:-1]
        windows = np.maximum(np.diff(text.offsets) - length, 0)  # a text's last byte is a space that does not belong to it
        least, span = _hashes(text, gram), 1
        while 2 * span <= reach:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if reach > span:
            least = np.minimum(least[: span - reach], least[reach - span :])

        # The windows of all texts end to end, each with its place in the batch.
        first = np.cumsum(windows) - windows
        place = np.arange(windows.sum()) + np.repeat(begin - first, windows)
        least = least[place]
        new = np.ones(len(place), bool)
        np.not_equal(least[1:], least[:-1], out=new[1:])
        new[first[windows > 0]] = True
        starts = np.flatnonzero(new)
        # Where one gram repeats without end, such as in a line of dashes, stretches are cut at a fixed length.
        runs = np.diff(starts, append=len(place))
        cuts = -(-runs // reach)
        within = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        at = np.repeat(starts, cuts) + within * reach
        size = np.minimum(np.repeat(starts + runs, cuts) - at, reach)

        context, here = mix(size.astype(np.uint64)), place[at]
        last = here + size + length - 9
        for step in range(0, reach + length - 1, 8):
            context = mix(context ^ text.blocks[np.minimum(here + step, last)])
        row = np.searchsorted(begin, here, "right") - 1
        doc, key, start = (batch.column(c).to_numpy(zero_copy_only=False)[row] for c in ("doc", "text_key", "start"))
        columns = [least[at].view(np.int64), context.view(np.int64), doc, key, (start + here - begin[row]).astype(np.int32), size.astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["rank", "context", "doc", "text_key", "start", "windows"])


def _joined(texts: pa.Array) -> TextBytes:
    joined = pc.binary_join_element_wise(pc.fill_null(texts, b""), pa.scalar(b"", pa.binary()), pa.scalar(b" ", pa.binary()))
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int32)[joined.offset : joined.offset + len(joined) + 1].astype(np.int64)
    padded = np.zeros(offsets[-1] - offsets[0] + 8, np.uint8)
    padded[:-8] = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return TextBytes(padded, offsets - offsets[0])


def _compare(batches: Iterator[pa.RecordBatch], settled: bool) -> Iterator[pa.RecordBatch]:
    """What sorted stretches show: those equal to one of an earlier document, and those that share a gram with unequal ones."""
    names = ["rank", "context", "doc", "text_key", "start", "windows"]
    opening = latest = None  # rank, context and first document of the first and the latest group of equal stretches

    for batch in batches:
        if not batch.num_rows:
            continue
        rank, context, doc = (batch.column(c).to_numpy() for c in names[:3])
        before = latest or (None, None, None)
        new_rank, new = np.ones(len(rank), bool), np.ones(len(rank), bool)
        new_rank[1:] = rank[1:] != rank[:-1]
        new[1:] = new_rank[1:] | (context[1:] != context[:-1])
        groups, group = np.flatnonzero(new), np.cumsum(new) - 1
        first_docs = doc[groups]
        if (rank[0], context[0]) == before[:2]:
            first_docs[0] = before[2]
        first = first_docs[group]
        # Grams with one context only are done; those at the ends of a batch may have more beyond it.
        contexts = np.bincount(np.cumsum(new_rank)[groups] - 1)
        contexts[[0, -1]] = 2
        finding = np.where(doc > first, _REPEATED, np.where((contexts[np.cumsum(new_rank) - 1] > 1) & (not settled), _GOES_ON, -1))
        opening = opening or (rank[0], context[0], doc[0])
        finding[(rank == opening[0]) & (context == opening[1])] = _OPEN
        latest = (rank[-1], context[-1], first[-1])
        kept = np.flatnonzero(finding >= 0)
        rows = batch.take(pa.array(kept))
        yield pa.RecordBatch.from_arrays([pa.array(finding[kept].astype(np.int32)), *(rows.column(c) for c in names)], ["finding", *names])
    if opening:
        edges = np.array([opening, latest], np.int64).T
        filler = pa.array([0, 0], pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array([_EDGE] * 2, pa.int32()), *map(pa.array, edges), filler, filler, filler], ["finding", *names])
