"""Listening-log ingestion: strict parsers, alias resolution and catalogue lookups.

Inputs are tables of raw lines ``(file_name, line_no, line)``.  Every parser
returns the accepted rows; the matching ``typed_*`` function returns every line
with its text and status, so rejected lines can be set aside and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import SIGNED_DIGITS, int32_text, int64_text, strip_controls

LINE_KEY = ["file_name", "line_no"]
# Lines that one task looks for copies among.
LINES_PER_TASK = 1_000_000

# Three signed integers separated by single spaces, nothing before or after.
_THREE_INTS = rf"\A{SIGNED_DIGITS} {SIGNED_DIGITS} {SIGNED_DIGITS}\z"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: chunks delivered twice are the same lines.

    Repeated rows are whole copies, so grouping on all three columns is the
    same as keeping one row per position; it also keeps the aggregate a
    hash aggregate (no per-group string buffer, hence no sort).

    Almost all lines are different, so looking for copies before the shuffle
    would only fill the memory of the reading tasks.  The lines are dealt out
    first, into more parts the more there are: a task holds about
    ``LINES_PER_TASK`` of them in a log of any length.
    """
    lines = lines.select(*LINE_KEY, "line")
    parts = max(lines.count() // LINES_PER_TASK + 1, lines.sparkSession.sparkContext.defaultParallelism)
    return lines.repartition(parts, *lines.columns).distinct()


def _play_fields(lines: DataFrame, parse) -> DataFrame:
    body = F.rtrim(F.col("line"))
    parts = F.split(body, " ", -1)
    return lines.select(
        *LINE_KEY,
        "line",
        body.rlike(_THREE_INTS).alias("_shape"),
        parse(F.get(parts, F.lit(0))).alias("user_id"),
        parse(F.get(parts, F.lit(1))).alias("artist_id"),
        parse(F.get(parts, F.lit(2))).alias("play_count"),
    )


def typed_play_lines(lines: DataFrame) -> DataFrame:
    """Every listening line with its typed fields and ``status``, accepted or rejected."""
    typed = _play_fields(lines, int32_text)
    ok = F.col("_shape") & F.col("user_id").isNotNull() & F.col("artist_id").isNotNull() & F.col("play_count").isNotNull()
    return typed.withColumn("status", F.when(ok, "accepted").otherwise("rejected")).drop("_shape")


def parse_play_lines(lines: DataFrame) -> DataFrame:
    """``USER ARTIST COUNT`` lines to typed plays.

    A line is valid when, after removing trailing spaces, it is exactly three
    single-space separated signed decimals, each within the 32-bit range.
    Zero and negative counts are kept; nothing is summed.
    """
    accepted = typed_play_lines(distinct_lines(lines)).where("status = 'accepted'")
    return accepted.select(*LINE_KEY, "user_id", "artist_id", "play_count")


def play_rejects(lines: DataFrame) -> DataFrame:
    """Listening lines that fail :func:`parse_play_lines`, with their text."""
    return typed_play_lines(distinct_lines(lines)).where("status = 'rejected'").select(*LINE_KEY, "line")


def typed_artist_lines(lines: DataFrame) -> DataFrame:
    """Every catalogue line with its id, name and ``status``, accepted or rejected."""
    line = F.col("line")
    has_tab = F.instr(line, "\t") > 0
    artist_id = int32_text(F.substring_index(line, "\t", 1))
    name = strip_controls(F.expr("substring(line, instr(line, '\t') + 1)"))
    return lines.select(
        *LINE_KEY,
        "line",
        F.when(has_tab, artist_id).alias("artist_id"),
        name.alias("name"),
    ).withColumn("status", F.when(F.col("artist_id").isNotNull(), "accepted").otherwise("rejected"))


def parse_artist_lines(lines: DataFrame) -> DataFrame:
    """``ID<TAB>NAME`` lines to ``(artist_id, name)``.

    The id is the text before the first tab and must be a strict 32-bit
    decimal; the name is the rest, later tabs included, with characters up to
    U+0020 stripped from both ends.  An empty name is kept.
    """
    return typed_artist_lines(lines).where("status = 'accepted'").select(*LINE_KEY, "artist_id", "name")


def typed_alias_lines(lines: DataFrame) -> DataFrame:
    """Every alias line with both ids and ``status``: accepted, skipped (blank, or an empty first field) or rejected."""
    parts = F.split(F.col("line"), "\t", -1)
    first = F.get(parts, F.lit(0))
    second = F.get(parts, 1)
    skipped = (F.col("line") == "") | (first == "")
    alias_id = int32_text(first)
    canonical_id = int32_text(second)
    status = (
        F.when(skipped, F.lit("skipped"))
        .when(alias_id.isNotNull() & canonical_id.isNotNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    return lines.select(*LINE_KEY, "line", alias_id.alias("alias_id"), canonical_id.alias("canonical_id"), status.alias("status"))


def accepted_alias_lines(lines: DataFrame) -> DataFrame:
    """Alias lines whose first two tab-separated fields are strict 32-bit decimals."""
    return typed_alias_lines(lines).where(F.col("status") == "accepted").select(*LINE_KEY, "alias_id", "canonical_id")


def parse_alias_lines(lines: DataFrame) -> DataFrame:
    """One canonical id per alias id; the last accepted line in (file_name, line_no) order wins.

    Self-mappings and targets missing from the catalogue are kept; extra
    fields are ignored.  The grouping keeps one row per alias, so joins on
    the result can never multiply rows.
    """
    return last_mappings(accepted_alias_lines(lines))


def last_mappings(accepted: DataFrame) -> DataFrame:
    """The last of the accepted mappings of each alias, in (file_name, line_no) order."""
    return accepted.groupBy("alias_id").agg(F.max_by("canonical_id", F.struct("file_name", "line_no")).alias("canonical_id"))


def canonicalize_plays(plays: DataFrame, aliases: DataFrame, item_col: str = "artist_id") -> DataFrame:
    """Replace alias item ids with their canonical id, one hop only.

    The session's broadcast threshold decides whether the aliases travel to the
    plays; if not, adaptive execution splits the hot artist's partition.
    """
    lookup = aliases.select(F.col("alias_id").alias("_alias"), F.col("canonical_id").alias("_canonical"))
    joined = plays.join(lookup, plays[item_col] == lookup["_alias"], "left")
    cols = [F.coalesce("_canonical", item_col).alias(item_col) if c == item_col else F.col(c) for c in plays.columns]
    return joined.select(*cols)


def wide_play_lines(lines: DataFrame) -> DataFrame:
    """Well-formed listening lines with ids and counts of up to 64 bits, which may be too large for a model."""
    typed = _play_fields(distinct_lines(lines), int64_text)
    ok = typed.where(
        F.col("_shape") & F.col("user_id").isNotNull() & F.col("artist_id").isNotNull() & F.col("play_count").isNotNull()
    )
    return ok.select(*LINE_KEY, "user_id", "artist_id", "play_count")


def narrow_plays(wide: DataFrame) -> DataFrame:
    """The rows of :func:`wide_play_lines` that fit 32 bits: the same plays as :func:`parse_play_lines` gives."""
    values = ["user_id", "artist_id", "play_count"]
    return wide.withColumns({c: F.col(c).try_cast("int") for c in values}).dropna(subset=values)


def id_ranges(lines: DataFrame) -> DataFrame:
    """Extremes of user and artist ids over well-formed 64-bit lines, and whether they fit 32 bits."""
    return wide_id_ranges(wide_play_lines(lines))


def wide_id_ranges(wide: DataFrame) -> DataFrame:
    """The extremes of :func:`id_ranges` for lines that are parsed already."""
    ext = wide.agg(
        F.count("*").alias("n_lines"),
        F.min("user_id").alias("min_user"),
        F.max("user_id").alias("max_user"),
        F.min("artist_id").alias("min_artist"),
        F.max("artist_id").alias("max_artist"),
    )
    lo, hi = -(2**31), 2**31 - 1
    fits = F.lit(True)
    for c in ["min_user", "max_user", "min_artist", "max_artist"]:
        fits = fits & F.coalesce(F.col(c).between(lo, hi), F.lit(True))
    return ext.withColumn("fits_int32", fits)


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(field, n, mean, stddev_pop, min, max)`` for each column, in one scan."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_pop(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("field"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__sd").alias("stddev_pop"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def alias_audit(aliases: DataFrame, artists: DataFrame) -> DataFrame:
    """Each alias beside its canonical id and both names (one row per name combination)."""
    names = artists.select("artist_id", "name")
    a = names.select(F.col("artist_id").alias("_aid"), F.col("name").alias("alias_name"))
    c = names.select(F.col("artist_id").alias("_cid"), F.col("name").alias("canonical_name"))
    return (
        aliases.join(a, aliases["alias_id"] == a["_aid"], "left")
        .join(c, aliases["canonical_id"] == c["_cid"], "left")
        .select("alias_id", "canonical_id", "alias_name", "canonical_name")
    )


def unresolved_alias_chains(aliases: DataFrame, plays: DataFrame) -> DataFrame:
    """Aliases whose target is itself an alias to a third id, with the raw play rows naming them."""
    first = aliases.where(F.col("alias_id") != F.col("canonical_id")).select(
        F.col("alias_id"), F.col("canonical_id").alias("target_id")
    )
    second = aliases.where(F.col("alias_id") != F.col("canonical_id")).select(
        F.col("alias_id").alias("_b"), F.col("canonical_id").alias("final_id")
    )
    chains = first.join(second, first["target_id"] == second["_b"]).select("alias_id", "target_id", "final_id")
    # Counted before the join, so an artist with very many plays arrives as one row.
    counts = plays.groupBy(F.col("artist_id").alias("alias_id")).agg(F.count("*").alias("plays"))
    return chains.join(counts, "alias_id", "left").select(
        "alias_id", "target_id", "final_id", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays")
    )


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """``alias_id``, ``final_id`` and ``hops``: every alias followed through all mappings to where they end.

    An id that is no alias, or is mapped to itself, is an end.  Aliases on or
    leading into a loop of several ids have none, so their values are null.
    Each round joins the paths found so far end to end and so doubles them;
    long chains take few rounds.
    """
    paths = aliases.select(
        "alias_id", F.col("canonical_id").alias("final_id"), (F.col("canonical_id") != F.col("alias_id")).cast("long").alias("hops")
    ).checkpoint()
    going_on = aliases.where("alias_id != canonical_id").select(F.col("alias_id").alias("final_id"))
    before, open_paths = None, paths.join(going_on, "final_id", "left_semi").count()
    # Where a path is open after a doubling, shorter ones to the same end closed; if none did, only loops are left.
    while open_paths and open_paths != before:
        onward = paths.select(F.col("alias_id").alias("final_id"), F.col("final_id").alias("_next"), F.col("hops").alias("_more"))
        paths = paths.join(onward, "final_id", "left").select(
            "alias_id", F.coalesce("_next", "final_id").alias("final_id"), (F.col("hops") + F.coalesce("_more", F.lit(0))).alias("hops")
        ).checkpoint()
        before, open_paths = open_paths, paths.join(going_on, "final_id", "left_semi").count()
    loops = going_on.withColumn("_loop", F.lit(True))
    ended = F.col("_loop").isNull()
    return paths.join(loops, "final_id", "left").select(
        "alias_id", F.when(ended, F.col("final_id")).alias("final_id"), F.when(ended, F.col("hops")).cast("int").alias("hops")
    )


def alias_candidates(artists: DataFrame, popularity: DataFrame, min_length: int = 6) -> DataFrame:
    """``artist_id``, ``canonical_id`` and the ``plays`` of both, for artists that look like misspelt copies of a more played one.

    Two artists are alike when one character more, less or other turns a name
    of one into a name of the other.  Case doesn't matter, white space and
    control characters inside a name count as one space, and names shorter than
    ``min_length`` are left out.  The canonical artist is the alike one with most
    plays, then the smallest id.

    Every name is keyed by its text and by what it becomes without each of its
    characters.  Names under one key are alike by the way they got there, and
    only the most played artist of each can be a canonical one.  So keys are
    aggregated and never joined pair by pair, however many artists share a name.
    """
    name = F.lower(F.regexp_replace("name", r"[\x00-\x20]+", " "))
    plays = popularity.select("artist_id", F.col("total_plays").alias("plays"))
    known = artists.select("artist_id", name.alias("name")).distinct().where(F.length("name") >= min_length)
    known = known.join(plays, "artist_id", "left").select(
        "artist_id", "name", F.struct(F.coalesce("plays", F.lit(0)).alias("plays"), (-F.col("artist_id").cast("bigint")).alias("minus_id")).alias("rank")
    ).checkpoint()

    # Keys take up many times the room of the names, so their parts are set by number, and no join may broadcast them.
    parts = int(artists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = known.groupBy("name").agg(F.max("rank").alias("rank")).repartition(parts).withColumn("name_id", F.monotonically_increasing_id()).checkpoint()
    keyed = names.select("name_id", "rank", "name").mapInArrow(_name_keys, "name_id bigint, rank struct<plays: bigint, minus_id: bigint>, a bigint, b bigint, whole boolean")
    best = keyed.groupBy("a", "b").agg(
        F.max(F.when(F.col("whole"), F.col("rank"))).alias("whole_best"), F.max("rank").alias("any_best"), F.count("*").alias("n")
    )
    found = keyed.drop("rank").join(best.where("n > 1").drop("n").hint("merge"), ["a", "b"])
    found = found.groupBy("name_id").agg(F.max(F.when(F.col("whole"), F.col("any_best")).otherwise(F.col("whole_best"))).alias("best"))
    found = found.join(names.select("name_id", "name"), "name_id").drop("name_id")
    # Artists that share a name need no key.
    found = found.unionByName(names.select("name", F.col("rank").alias("best")))
    target = known.join(found, "name").groupBy("artist_id", "rank").agg(F.max("best").alias("best")).where("best > rank")
    return target.select(
        "artist_id", (-F.col("best.minus_id")).cast("int").alias("canonical_id"), F.col("rank.plays").alias("plays"), F.col("best.plays").alias("canonical_plays")
    )


def _name_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of every name: two hashes of its text, and of what is left without each one of its characters.

    A text that lost a character meets whole names, which are one shorter, and
    by a second key texts that lost one at the same place.  A text's hash is the
    exclusive or of those of its characters with their places.  So running
    totals give all keys of a name in one pass, however long it is.
    """
    for batch in batches:
        ends = np.cumsum(pc.utf8_length(batch.column("name")).to_numpy())
        # Names of about a million characters at a time.
        cuts = np.flatnonzero(np.diff(ends >> 20, prepend=0, append=-1))
        for start, stop in zip([0, *cuts[:-1]], cuts):
            part = batch.slice(start, stop - start)
            if part.num_rows:
                yield _keys_of_names(part)


def _keys_of_names(names: pa.RecordBatch) -> pa.RecordBatch:
    length = pc.utf8_length(names.column("name")).to_numpy().astype(np.int64)
    row, first = np.repeat(np.arange(len(length)), length), np.cumsum(length) - length
    place = (np.arange(len(row)) - first[row]).astype(np.uint64)
    letters = np.frombuffer("".join(names.column("name").to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64) << np.uint64(32)
    hashes = []
    for seed in (1, 2):
        here, moved = (_spread(_spread(letters | at) + np.uint64(seed)) for at in (place + np.uint64(1), place))
        # Totals over all names end to end; those up to a name's first character cancel out.
        here, moved = (np.bitwise_xor.accumulate(np.concatenate([[np.uint64(0)], h])) for h in (here, moved))
        whole = here[first + length] ^ here[first]
        cut = here[:-1] ^ here[first][row] ^ moved[1:] ^ moved[first + length][row]
        hashes.append(np.concatenate([whole, cut, cut ^ _spread(place + np.uint64(seed))]).view(np.int64))
    rows = pa.array(np.concatenate([np.arange(len(length)), row, row]))
    is_whole = np.repeat([True, False, True], [len(length), len(row), len(row)])
    columns = [names.column("name_id").take(rows), names.column("rank").take(rows), *map(pa.array, hashes), pa.array(is_whole)]
    return pa.RecordBatch.from_arrays(columns, ["name_id", "rank", "a", "b", "whole"])


def _spread(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def busiest_user(plays: DataFrame) -> DataFrame:
    """One-row frame with the user having the most rows (smallest id on ties)."""
    return (
        plays.groupBy("user_id")
        .agg(F.count("*").alias("_rows"))
        .orderBy(F.desc("_rows"), F.asc("user_id"))
        .limit(1)
        .select("user_id")
    )


def user_history(plays: DataFrame, artists: DataFrame, user: DataFrame) -> DataFrame:
    """Distinct artists of the users in ``user`` (a frame of ``user_id``), with catalogue names."""
    played = plays.join(user, "user_id", "left_semi").select("artist_id").distinct()
    return played.join(artists.select("artist_id", "name"), "artist_id", "left").select("artist_id", "name")


def artist_popularity(plays: DataFrame) -> DataFrame:
    """Total plays (64-bit) and distinct listeners per artist."""
    return plays.groupBy("artist_id").agg(
        F.sum(F.col("play_count").cast("bigint")).alias("total_plays"),
        F.countDistinct("user_id").alias("listeners"),
    )


def top_artists(popularity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artists with most plays, smaller id first on ties, ranked 1..k."""
    top = popularity.orderBy(F.desc("total_plays"), F.asc("artist_id")).limit(k)
    # At most k rows reach the ranking window.
    rank = F.row_number().over(Window.orderBy(F.desc("total_plays"), F.asc("artist_id")))
    return top.select(rank.cast("int").alias("rank"), "artist_id", "total_plays")


def user_artist_sets(plays: DataFrame) -> DataFrame:
    """Each user's ascending array of distinct artists and its size.

    Distinct (user, artist) pairs are formed first, spread over both keys, so
    the per-user list can hold at most one entry per catalogue artist.
    """
    pairs = plays.select("user_id", "artist_id").distinct()
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("artist_id")).alias("artists")).select(
        "user_id", "artists", F.size("artists").alias("n_artists")
    )
