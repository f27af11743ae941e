"""Line dedup: lines that stand earlier in the corpus already, whole or with a few words changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import freed_shuffles, run_folder, scratch_folder

# Lines of fewer words count as copies only when equal; from here on one changed word leaves four fifths of a line.
MIN_WORDS = 5
# A longer line may differ from its copy in one word for each so many of the shorter line's words.
WORDS_PER_CHANGE = 10

# Word n-grams that long lines are compared by, and how many of the most common ones, and of words, are put last.
_GRAM_WORDS = 3
_COMMON = 10_000
_SAMPLE = 0.01
# The place of an n-gram that stands in its line more than once.
_ANYWHERE = 0xFFFF
# Lines that share an n-gram are compared if there are no more of them; among more, lines must share a rare word too.
_CROWD = 256


def duplicate_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``line_no``, ``kept_doc_id``, ``kept_line_no`` and ``changed_words`` for every line to drop.

    A line is dropped when an equal line, or (from ``min_words`` words on) one
    that differs by few added, missing or changed words, stands earlier: under
    a smaller ``doc_id``, or higher in the same text.  One word may differ, and
    from 20 words on one in ``WORDS_PER_CHANGE`` of the shorter line's.  The kept
    position is the earliest such line.  ``changed_words`` counts the words that
    set the two apart, 0 for an equal line.  Lines are parted by
    line feeds and counted from 0; outer white space is ignored and words are
    parted by single spaces.  Blank lines, null texts and rows without an id
    give no rows.  Documents whose id repeats are compared as they stand, so
    lines repeated at one position count once.
    """
    spark = docs.sparkSession
    stored = run_folder(spark, "repeated-lines")
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    lines = _lines(docs).selectExpr("doc_id", "line_no", "line", "xxhash64(line) AS h1", "xxhash64(1, line) AS h2")

    with freed_shuffles(spark), scratch_folder(spark, "line-dedup") as folder:
        counted = lines.withColumn("n", F.expr("length(line) - length(replace(line, ' ', '')) + 1"))
        long = F.col("n") >= max(min_words, 2 * WORDS_PER_CHANGE)
        sample = _lines(docs.sample(_SAMPLE, seed=1)).where(F.size(F.split("line", " ")) >= 2 * WORDS_PER_CHANGE)
        counted = counted.withColumns({"grams": F.when(long, _rarest(_GRAM_WORDS, _common(sample, _GRAM_WORDS))), "parities": F.when(long, _parities("line"))})
        # Long lines that one word sets apart share an n-gram too, so only a short line, or one that meets a short one, needs its halves.
        halves = _half_keys(counted, F.col("n").between(min_words, 2 * WORDS_PER_CHANGE))
        firsts = halves.groupBy("h1", "h2").agg(
            F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("copies"), *(F.min(k).alias(k) for k in ("n", *_HALVES, "parities", "grams"))
        )
        with scratch_folder(spark, "line-grams") as wide:
            # The n-grams take up most of the room and are needed once.
            firsts.write.parquet(wide)
            firsts = spark.read.parquet(wide)
            _shared_grams(firsts).write.parquet(f"{folder}/grams")
            firsts.drop("grams").write.parquet(f"{folder}/firsts")
        firsts, keys = (spark.read.parquet(f"{folder}/{name}") for name in ("firsts", "grams"))

        near = _near_lines(docs, firsts, keys, folder).withColumnsRenamed({"first": "near_first"})
        known = firsts.select("h1", "h2", "first", "copies").join(near, F.col("first") == F.col("near_first"), "left")
        known.where("copies > 1 OR kept IS NOT NULL").select("h1", "h2", "first", "kept", "changed").write.parquet(stored)
    known = spark.read.parquet(stored)
    here = F.struct("doc_id", "line_no")
    dropped = lines.drop("line").join(known, ["h1", "h2"]).where((here != F.col("first")) | F.col("kept").isNotNull())
    kept = F.coalesce("kept", "first")
    return dropped.select(
        "doc_id", "line_no", kept["doc_id"].alias("kept_doc_id"), kept["line_no"].alias("kept_line_no"), F.coalesce("changed", F.lit(0)).alias("changed_words")
    )


def drop_duplicate_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the lines that :func:`duplicate_lines` names cut out of ``text``; all columns and rows stay."""
    drops = duplicate_lines(docs, min_words).groupBy("doc_id").agg(F.collect_set("line_no").alias("drops"))
    # The other columns travel in a struct, where their names meet no others.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.col("text").alias("whole"))
    cut = F.expr("array_join(filter(split(whole, '\\n', -1), (line, i) -> NOT array_contains(drops, i)), '\\n')")
    text = F.when(F.col("drops").isNull(), F.col("whole")).otherwise(cut)
    joined = rows.join(drops, F.col("id") == F.col("doc_id"), "left")
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _lines(docs: DataFrame, *more: str) -> DataFrame:
    lines = docs.select("doc_id", *more, F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    return lines.withColumn("line", F.btrim("line", F.lit(" \t\r\x0b\x0c"))).where("line != ''")


_HALVES = ("front", "front_longer", "back", "back_longer")


def _half_keys(lines: DataFrame, wanted: Column) -> DataFrame:
    """Hashes of the halves of the ``wanted`` lines, as cut by a line's own number of words and by one more.

    Two lines that one word sets apart have the same front half or the same
    back half, if both are cut by the number of words of the longer.
    """
    cuts = {"": "n", "_longer": "n + 1"}
    fronts = {f"front{k}": F.expr(f"xxhash64('front', substring_index(line, ' ', int(({m}) div 2)))") for k, m in cuts.items()}
    backs = {f"back{k}": F.expr(f"xxhash64('back', substring_index(line, ' ', int(({m}) div 2 - ({m}))))") for k, m in cuts.items()}
    return lines.withColumns({k: F.when(wanted, half) for k, half in (fronts | backs).items()}).drop("line")


def _parities(line: str) -> Column:
    """For each of 64 buckets of words, as the bits of a number, whether the line has an odd number of words there.

    An added or missing word turns one bit over and a changed one two at most,
    so lines with more different bits need not be read to know that they are far apart.
    """
    return F.expr(f"aggregate(split({line}, ' '), 0L, (bits, w) -> bits ^ shiftleft(1L, hash(w) & 63))")


# Whether two long lines may be close by their words' parities.
_PARITIES_FIT = f"bit_count(parities ^ kept_parities) <= 2 * int(least(n, kept_n) div {WORDS_PER_CHANGE})"


def _maybe_close(pairs: DataFrame, firsts: DataFrame) -> DataFrame:
    """The pairs ``first`` and ``kept`` of long lines that their words' parities do not tell to be far apart."""
    lines = firsts.where("parities IS NOT NULL").select("first", "n", "parities")
    earlier = lines.select(*(F.col(c).alias(k) for c, k in (("first", "kept"), ("n", "kept_n"), ("parities", "kept_parities"))))
    return pairs.join(lines, "first").join(earlier, "kept").where(_PARITIES_FIT).select("first", "kept")


def _grams(line: str, n: int) -> str:
    gram = ", ".join(f"w[i + {k}]" for k in range(n))
    return f"transform(array(split({line}, ' ')), w -> transform(sequence(0, size(w) - {n}), i -> xxhash64({gram})))[0]"


def _changes(n: str) -> str:
    return f"int({n} div {WORDS_PER_CHANGE})"


def _rarest(n: int, common: list[int]) -> Column:
    """As many of a line's word ``n``-grams, the common ones last, as any close line must share one of.

    A changed word breaks at most ``n`` n-grams.  So if d words may differ, at
    most ``n * d`` n-grams of either line are missing from the other, and the
    first ``n * d + 1`` of both, in one order for all lines, have one in common.
    The low 16 bits of an entry are the n-gram's place in the line.
    """
    high, low, last = F.lit((1 << 63) - 1), F.expr("(-9223372036854775807L - 1L)"), F.lit(_ANYWHERE - 1)
    order = F.transform(
        F.expr(_grams("line", n)),
        lambda g, i: F.when(g.isin(common), g.bitwiseAND(high)).otherwise(g.bitwiseOR(low)).bitwiseAND(F.lit(~_ANYWHERE)).bitwiseOR(F.least(i, last).cast("long")),
    )
    return F.slice(F.sort_array(order), 1, F.expr(f"{n} * {_changes('n')} + 1"))


def _keys(entries: str, name: str) -> Column:
    """One row for each n-gram of :func:`_rarest` as ``name`` and ``<name>_at``; one that repeats in its line may stand anywhere."""
    same = "coalesce(shiftright(get({0}, i {1} 1), 16) = shiftright(g, 16), false)"
    once = f"array_distinct(transform({entries}, (g, i) -> if({same.format(entries, '-')} OR {same.format(entries, '+')}, g | {_ANYWHERE}, g)))"
    return F.expr(f"inline(transform({once}, g -> struct(shiftright(g, 16) AS {name}, int(g & {_ANYWHERE}) AS {name}_at)))")


def _common(lines: DataFrame, n: int) -> list[int]:
    """The most common n-grams of a sample.  They only order the n-grams of a line, so results do not depend on them."""
    counts = lines.select("line").distinct().select(F.explode(F.array_distinct(F.expr(_grams("line", n)))).alias("gram")).groupBy("gram").count()
    return [r["gram"] for r in counts.where("count >= 5").orderBy(F.desc("count"), "gram").limit(_COMMON).collect()]


def _chosen_lines(docs: DataFrame, chosen: DataFrame, mark: str) -> DataFrame:
    """``first``, ``line`` and ``mark`` of the lines at the places ``first``."""
    wanted = chosen.groupBy("first.doc_id").agg(F.map_from_entries(F.collect_list(F.struct("first.line_no", mark))).alias("wanted"))
    texts = _lines(docs.join(wanted, "doc_id"), "wanted").withColumn(mark, F.expr("wanted[line_no]")).where(F.col(mark).isNotNull())
    return texts.select(F.struct("doc_id", "line_no").alias("first"), "line", mark).distinct()


def _shared_grams(firsts: DataFrame) -> DataFrame:
    """Each n-gram that several lines have, with the earliest of them and the earliest one of the same length that has it at the same place."""
    keys = firsts.where("grams IS NOT NULL").select("first", "n", _keys("grams", "gram")).repartition("gram")
    same, alike = Window.partitionBy("gram"), Window.partitionBy("gram", "n", "gram_at")
    keys = keys.withColumns({"lines": F.count("*").over(same), "least": F.min(F.struct("first", "n", "gram_at")).over(same)}).where("lines > 1")
    return keys.withColumn("alike", F.min("first").over(alike))


def _near_lines(docs: DataFrame, firsts: DataFrame, keys: DataFrame, folder: str) -> DataFrame:
    """``first``, ``kept`` and ``changed``: distinct lines with the earliest line before them that few words set apart."""
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        # Every step is stored, so that its shuffle files are gone before the next one starts.
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    fits = _at_one_place("least.n", ("gram_at", "least.gram_at"))
    likely = keys.groupBy("first").agg(F.min("least.first").alias("earliest"), F.min(F.when(fits, F.col("least.first"))).alias("fitting"), F.min("alike").alias("alike"))
    likely = stored(likely.where("earliest < first"), "likely")
    likely_pairs = likely.select("first", F.explode(F.array_distinct(F.array("fitting", "alike"))).alias("kept")).where("kept < first")
    likely_pairs = stored(_maybe_close(likely_pairs, firsts), "likely_pairs")

    # Lines that share no half with another line have no partner one word apart; few are left after this.
    halves = firsts.select("first", F.explode(F.array_distinct(F.array(*_HALVES))).alias("half")).where("half IS NOT NULL")
    common = halves.groupBy("half").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a != b").select("half")
    halved = halves.join(common, "half", "left_semi").select("first", F.lit(True).alias("halved"))
    compared = _both_lines(likely_pairs).union(keys.where(f"lines > {_CROWD}").select("first"))
    maybe = halved.union(compared.select("first", F.lit(False))).groupBy("first").agg(F.max("halved").alias("halved"))
    lines = stored(_chosen_lines(docs, maybe, "halved"), "lines")

    variants = stored(_deletion_variants(lines.where("halved")), "variants")
    groups = variants.groupBy("key").agg(
        F.min(F.when(F.col("whole"), F.col("first"))).alias("whole_line"), F.min(F.when(~F.col("whole"), F.col("first"))).alias("cut_line")
    )
    groups = groups.where("whole_line IS NULL OR cut_line IS NOT NULL")
    # A line cut at one place meets others cut there; cut at any place, it meets the line that is one word shorter.
    partner = F.when(F.col("pairs_with_whole"), F.col("whole_line")).otherwise(F.col("cut_line"))
    pairs = stored(variants.join(groups, "key").select("first", partner.alias("kept")).where("kept < first").distinct(), "neighbours")

    lines = lines.drop("halved")

    def with_lines(pairs: DataFrame, lines: DataFrame) -> DataFrame:
        return pairs.join(lines, "first").join(lines.select(F.col("first").alias("kept"), F.col("line").alias("kept_line")), "kept")

    few_changes = F.expr(f"size(array_except(split(line, ' '), split(kept_line, ' '))) <= size(split(line, ' ')) div {WORDS_PER_CHANGE}")
    one = with_lines(pairs, lines).where(_one_word_apart("line", "kept_line")).select("first", "kept", F.lit(1).alias("changed"))
    one = stored(one, "one")
    # The distance takes long to find, so lines that differ in too many words anyway get none.
    apart = _words_apart("line", "kept_line").alias("changed")

    def close(pairs: DataFrame, lines: DataFrame, name: str) -> DataFrame:
        # The few pairs are dealt out, as each takes long. A filter on the distance before it is stored would find it twice.
        pairs = pairs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "first", "kept")
        return stored(with_lines(pairs, lines).where(few_changes).select("first", "kept", apart), name).where("changed > 0")

    # No close line stands before the earliest one that shares an n-gram, so a line close to that needs no other. For the rest,
    # only lines before the closest known one matter. That leaves few pairs in large groups of near copies.
    known = one.union(close(likely_pairs, lines, "likely_close"))
    known = stored(known.groupBy("first").agg(F.min(F.struct("kept", "changed")).alias("best")), "known")
    open_lines = likely.join(known, "first", "left").where("best IS NULL OR best.kept > earliest")
    open_lines = stored(open_lines.select("first", F.coalesce("best.kept", "first").alias("before")), "open")
    far_pairs = stored(_far_pairs(keys.join(firsts.select("first", "parities"), "first"), open_lines, lines), "pairs")
    far_lines = _chosen_lines(docs, _both_lines(far_pairs).distinct().withColumn("far", F.lit(True)), "far")
    others = close(far_pairs, stored(far_lines.drop("far"), "far_lines"), "others")
    best = known.select("first", "best").union(others.select("first", F.struct("kept", "changed"))).groupBy("first").agg(F.min("best").alias("best"))
    return stored(best.select("first", "best.kept", "best.changed"), "best")


def _both_lines(pairs: DataFrame) -> DataFrame:
    return pairs.select("first").union(pairs.select("kept"))


def _at_one_place(other_n: str, *places: tuple[str, str]) -> Column:
    """Whether two lines may be close by their lengths and by the places of a part that they share: it has moved by no more words than may differ."""
    may_differ = _changes(f"least(n, {other_n})")
    near = [f"({a} = {_ANYWHERE} OR {b} = {_ANYWHERE} OR abs({a} - {b}) <= {may_differ})" for a, b in places]
    return F.expr(" AND ".join([f"abs(n - {other_n}) <= {may_differ}", *near]))


def _far_pairs(keys: DataFrame, open_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """``first`` and ``kept``: each of ``open_lines`` with the lines before ``before`` that share an n-gram at about its place and may be close.

    Unrelated lines share n-grams by chance, the more often the more lines there
    are.  Their words' parities part them within the join, so that it gives no row for them.
    """
    # Lines made from one template share its n-grams, but only close ones share one of their rarest words as well.
    line = ["gram", "first", "n", "parities", "gram_at"]
    crowds = keys.where(f"lines > {_CROWD}").select(*line)
    crowded = lines.join(crowds.select("first").distinct(), "first", "left_semi")
    words = crowded.withColumn("n", F.size(F.split("line", " ")))
    words = words.withColumn("words", _rarest(1, _common(crowded.sample(_SAMPLE, seed=1), 1))).select("first", _keys("words", "word"))
    keys = keys.where(f"lines <= {_CROWD}").select(*line, F.lit(0).cast("long").alias("word"), F.lit(_ANYWHERE).alias("word_at"))
    keys = keys.unionByName(crowds.join(words, "first"))
    earlier = keys.select("gram", "word", *(F.col(c).alias(f"kept_{c}") for c in ("first", "n", "parities", "gram_at", "word_at")))
    close = (F.col("kept_first") < F.col("before")) & _at_one_place("kept_n", ("gram_at", "kept_gram_at"), ("word_at", "kept_word_at")) & F.expr(_PARITIES_FIT)
    return keys.join(open_lines, "first").join(earlier, ["gram", "word"]).where(close).select("first", F.col("kept_first").alias("kept")).distinct()


def _deletion_variants(lines: DataFrame) -> DataFrame:
    """Hashed keys of every line as it is and with each one of its words left out.

    A word's hash includes its place, and a line's hash is the exclusive or of
    those of its words.  So running totals over the words give all variants of
    a line in one pass over it: words before the gap keep their place, and
    those after it move up by one.
    """
    words = lines.repartition("first").select("first", F.posexplode(F.split("line", " ")).alias("i", "word"))
    words = words.selectExpr("first", "i", "xxhash64(word, i) AS here", "xxhash64(word, i - 1) AS moved")
    line = Window.partitionBy("first")
    so_far = line.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.bit_xor("here").over(so_far).bitwiseXOR(F.col("here"))
    after = F.bit_xor("moved").over(line).bitwiseXOR(F.bit_xor("moved").over(so_far))
    sums = words.select(
        "first", "i", before.bitwiseXOR(after).alias("cut"), F.bit_xor("here").over(line).alias("line_hash"), F.count("*").over(line).alias("n")
    )
    variant = F.expr(
        "array(struct(xxhash64(n - 1, cut, i) AS key, false AS whole, false AS pairs_with_whole),"
        " struct(xxhash64(n - 1, cut) AS key, false AS whole, true AS pairs_with_whole),"
        " if(i = 0, struct(xxhash64(n, line_hash) AS key, true AS whole, false AS pairs_with_whole), NULL))"
    )
    return sums.select("first", F.explode(variant).alias("v")).where("v IS NOT NULL").select("first", "v.*")


def _one_word_apart(a: str, b: str):
    """Whether the word edit distance of two different lines is 1: what follows the first difference is equal."""
    a, b = f"split({a}, ' ')", f"split({b}, ' ')"
    same = f"(array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false))"
    rest = "slice({0}, int({2} + int(size({0}) >= size({1}))), size({0}))"
    return F.expr(f"abs(size({a}) - size({b})) <= 1 AND {rest.format(a, b, same)} = {rest.format(b, a, same)}")


def _words_apart(a: str, b: str):
    """The word edit distance of two long lines, or -1 if it is above what their length allows.

    Every different word of the two lines becomes one character, so the edit
    distance of the characters is that of the words.  The words are dealt into
    buckets by their hash, of 64 on average and 128 at most; a word's bucket and its
    place there make its number, which is quick to find in lines of any length.
    """
    bucket = "int(pmod(xxhash64({0}), size(buckets)))"
    number = f"({bucket.format('w')} * 8192 + array_position(buckets[{bucket.format('w')}], w) + 65535)"
    utf8 = " + ".join(f"shiftleft(shiftright(p, {6 * k}) & 63, {8 * k})" for k in range(4))
    coded = f"array_join(transform(transform({{0}}, w -> {number}), p -> cast(unhex(hex(4034953344 + {utf8})) AS string)), '')"
    dealt = f"transform(sequence(0, least(127, size(d) div 64)), k -> filter(d, x -> pmod(xxhash64(x), least(128, size(d) div 64 + 1)) = k))"
    return F.expr(
        f"transform(array(struct(split({a}, ' ') AS a, split({b}, ' ') AS b)), s -> transform(transform(array(array_distinct(concat(s.a, s.b))), d -> {dealt}),"
        f" buckets -> levenshtein({coded.format('s.a')}, {coded.format('s.b')}, int(least(size(s.a), size(s.b)) div {WORDS_PER_CHANGE})))[0])[0]"
    )
