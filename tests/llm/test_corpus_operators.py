"""Corpus operators against brute-force versions, the tokenizer library, exact round trips and held-out rows.

All texts here are made up for the tests.
"""

import os
import random
import re
from collections import Counter
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm.decontamination import contaminated_documents
from tessera.llm.language import predict_languages
from tessera.llm.licenses import NOTICES, _full_texts, license_notices
from tessera.llm import line_dedup
from tessera.llm.line_dedup import drop_duplicate_lines, duplicate_lines
from tessera.llm.near_duplicates import close_pairs, near_duplicate_groups, simhash
from tessera.llm.pieces import decode_documents, encode_documents
from tessera.llm.pretokens import load_model, read_model
from tessera.llm.quality import quality_verdicts
from tessera.llm.sharding import balanced_shards
from tessera.llm.token_counts import token_counts
from tessera.llm.toxicity import toxicity_scores
from tessera.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "a ", " a", "  a   b ", "\n\t\r\n", "A b\nA b\n\nA b", "é漢字🎉 <s> 1", "x" * 5000, "go " * 3000, "a b c", "a b c"]


def frame(spark, texts, **more):
    """Documents with an extra column whose names clash with those the operators make."""
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score long, fingerprint string")


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def random_texts(n):
    pick = random.Random(3)
    return ["".join(pick.choice("aabcdeinrst  \n.é漢1") for _ in range(pick.randint(0, 80))) for _ in range(n)]


def test_encoding_equals_the_library_and_decodes_back(spark, model):
    texts = ODD_TEXTS + random_texts(300)
    encoded = encode_documents(frame(spark, texts), model).cache()
    library = load_model(model)
    for row in encoded.collect():
        assert row.token_ids == library.encode(texts[row.doc_id] or "")
        assert row.n_tokens == len(row.token_ids)
        assert row.restored is (None if texts[row.doc_id] is None else True)
    decoded = {r.doc_id: r.text for r in decode_documents(encoded, model).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}


def test_token_counts_equal_the_library(spark, model):
    texts = ODD_TEXTS + random_texts(300) + ["a\u2581b \u2581", "\u2581"]
    library = load_model(model)
    for row in token_counts(frame(spark, texts), model, max_tokens=100).collect():
        text = texts[row.doc_id] or ""
        n = len(library.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 100)


def word_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_duplicate_lines_against_all_pairs(spark):
    pick = random.Random(5)
    texts = ODD_TEXTS + [
        "\n".join(" ".join(pick.choice("abc") for _ in range(pick.choice([1, 3, 5, 6, 7]))) for _ in range(pick.randint(0, 5))) for _ in range(70)
    ]
    lines = [(i, k, s) for i, t in enumerate(texts) for k, line in enumerate((t or "").split("\n")) if (s := line.strip(" \t\r\x0b\x0c"))]
    want = {}
    for at, (i, k, line) in enumerate(lines):
        first = next(x for x in lines if x[2] == line)
        words = line.split(" ")
        near = [
            x for x in lines
            if x[:2] < first[:2] and min(len(words), len(x[2].split(" "))) >= 5 and abs(len(x[2]) - len(line)) < 9 and word_distance(words, x[2].split(" ")) == 1
        ]
        if near:
            want[i, k] = (*near[0][:2], 1)
        elif first[:2] != (i, k):
            want[i, k] = (*first[:2], 0)
    docs = frame(spark, texts)
    got = {(r[0], r[1]): tuple(r[2:]) for r in duplicate_lines(docs).collect()}
    assert got == want
    assert any(v[2] for v in want.values())

    cut = drop_duplicate_lines(docs)
    assert cut.columns == docs.columns
    for row in cut.collect():
        kept = None if texts[row.doc_id] is None else "\n".join(s for k, s in enumerate(texts[row.doc_id].split("\n")) if (row.doc_id, k) not in want)
        assert row.text == kept


def test_long_lines_may_differ_in_one_word_of_ten(spark):
    pick = random.Random(13)
    lines = []
    # With two or three different words, most parts of a line stand in it more than once.
    many = "abcdefghijklmnopqrst"
    for n, words in ((19, many), (20, many), (29, many), (40, many), (63, many), (34, "uv"), (57, "xyz")):
        base = [pick.choice(words) for _ in range(n)]
        for edits in (0, 1, 2, 3, 4, 5, 7, 9):
            line = list(base)
            for k in range(edits):
                at = (2 * k + 1) * len(line) // (2 * edits)
                line[at : at + 1] = [[f"é{edits}"], [], [line[at], f"new{edits}"]][pick.randrange(3)]
            lines.append(line)
    pick.shuffle(lines)
    want = {}
    for i, line in enumerate(lines):
        for k, other in enumerate(lines[:i]):
            shorter = min(len(line), len(other))
            if (apart := word_distance(line, other)) <= max(1, shorter // 10):
                want[i] = (k, apart)
                break
    assert {apart for _, apart in want.values()} > {1, 2, 3, 4}
    got = {r.doc_id: (r.kept_doc_id, r.changed_words) for r in duplicate_lines(frame(spark, [" ".join(x) for x in lines])).collect()}
    assert got == want


def test_lines_of_one_template_are_not_compared_with_each_other(spark, monkeypatch):
    # Made-up lines of 24 words that share the first 20; some of them differ in one or two of the others only.
    pick = random.Random(17)
    template = " ".join(f"same{i}" for i in range(20))
    ends = [[f"end{pick.randrange(10**6)}" for _ in range(4)] for _ in range(4000)]
    near = {i: 40 * pick.randrange(i // 40) + 1 for i in range(100, 4000, 40)}
    for i, k in near.items():
        ends[i] = [*ends[k][:2], f"new{i}", *ends[k][3:]]
    folders = []
    monkeypatch.setattr(line_dedup, "scratch_folder", lambda *a: nullcontext(folders.append(run_folder(*a)) or folders[-1]))
    got = {r.doc_id: (r.kept_doc_id, r.changed_words) for r in duplicate_lines(frame(spark, [f"{template} {' '.join(e)}" for e in ends])).collect()}
    assert {i: got.get(i, (None,))[0] for i in near} == near and len(got) == len(near)
    assert spark.read.parquet(f"{folders[0]}/pairs").count() < 2 * len(ends)


def test_near_copies_of_one_line_are_compared_with_the_earliest_only(spark, monkeypatch):
    # Sentences made up for the test: 40 copies of one line, each with another word changed.
    line, searched = [f"w{i}" for i in range(40)], []
    copies = [" ".join([*line[:i], f"other{i}", *line[i + 1 :]]) for i in range(40)]
    search = line_dedup._far_pairs
    monkeypatch.setattr(line_dedup, "_far_pairs", lambda keys, open_lines, lines: searched.append(open_lines.count()) or search(keys, open_lines, lines))
    got = {r.doc_id: (r.kept_doc_id, r.changed_words) for r in duplicate_lines(frame(spark, [" ".join(line), *copies])).collect()}
    assert got == {i: (0, 1) for i in range(1, 41)} and searched == [0]


def test_lines_with_few_words_in_common_are_not_read_again(spark, monkeypatch):
    # Made-up lines of 30 words; each two share three words in the same place, and only the last two lines are close.
    lines = [[f"word{i}-{k}" for k in range(27)] + [f"shared{i // 2}-{k}" for k in range(3)] for i in range(60)]
    lines.append(["changed", *lines[-1][1:]])
    read, choose = set(), line_dedup._chosen_lines
    monkeypatch.setattr(line_dedup, "_chosen_lines", lambda docs, chosen, mark: read.update(r.first.doc_id for r in chosen.collect()) or choose(docs, chosen, mark))
    got = [(r.doc_id, r.kept_doc_id, r.changed_words) for r in duplicate_lines(frame(spark, [" ".join(x) for x in lines])).collect()]
    assert got == [(60, 59, 1)] and read == {59, 60}


def test_lines_that_share_a_phrase_by_chance_give_no_pairs(spark, monkeypatch):
    # Made-up lines of 24 words that have only one phrase of nine words in common.
    lines, found = [" ".join([f"word{i}-{k}" for k in range(15)] + [f"phrase{k}" for k in range(9)]) for i in range(200)], []
    search = line_dedup._far_pairs

    def counted(keys, open_lines, lines):
        pairs = search(keys, open_lines, lines)
        found.append((open_lines.count() > 100, pairs.count()))
        return pairs

    monkeypatch.setattr(line_dedup, "_far_pairs", counted)
    assert duplicate_lines(frame(spark, lines)).count() == 0
    assert found == [(True, 0)]


def test_very_long_lines_are_compared(spark):
    words = [f"word{i}" for i in range(16_000)]
    edited = [*words[:500], "new", *words[501:9000], *words[9001:]]
    rows = duplicate_lines(frame(spark, [" ".join(words), " ".join(edited), " ".join(reversed(words))])).collect()
    assert [(r.doc_id, r.kept_doc_id, r.changed_words) for r in rows] == [(1, 0, 2)]


def test_simhash_follows_its_definition():
    def plain(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    texts = ODD_TEXTS + random_texts(200)
    assert simhash(pa.array(texts)).tolist() == [plain(t) for t in texts]


@pytest.mark.parametrize("bucket_rows", [50_000, 3])
def test_close_fingerprints_connect_as_all_pairs_do(spark, bucket_rows):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 30, dtype=np.uint64)
    flips = [base ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, 30)).astype(np.uint64)) for _ in range(8)]
    prints = np.unique(np.concatenate([base, *flips]))
    root = list(range(len(prints)))

    def find(x):
        return x if root[x] == x else find(root[x])

    def join(a, b):
        root[max(find(a), find(b))] = min(find(a), find(b))

    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3).tolist():
            join(i, j)
    want = [find(i) for i in range(len(prints))]
    nodes = spark.createDataFrame([(i, p) for i, p in enumerate(prints.view(np.int64).tolist())], "node long, fingerprint long")
    links = close_pairs(nodes, bucket_rows=bucket_rows).collect()
    root = list(range(len(prints)))
    for a, b in links:
        join(a, b)
    assert [find(i) for i in range(len(prints))] == want


def test_near_duplicate_groups_name_the_smallest_id(spark):
    words = [f"w{i}" for i in range(400)]
    edited = words[:200] + ["changed"] + words[201:]
    other = [f"v{i}" for i in range(400)]
    texts = [" ".join(other), " ".join(words), None, " ".join(edited), " ".join(words).upper(), "", " "]
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(frame(spark, texts)).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 1, 4: 1, 5: 2, 6: 2}
    assert near_duplicate_groups(frame(spark, texts).limit(0)).count() == 0


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_quality_counts_and_verdicts(spark):
    pick = random.Random(7)
    good = [" ".join(pick.choice(["river", "stone", "green", "walks", "slowly", "under"]) + pick.choice("abcdefgh") for _ in range(60)) for _ in range(60)]
    bad = [" ".join(pick.choice(["%%", "$$"]) + pick.choice("ABCDEFGH") * 3 for _ in range(60)) for _ in range(60)]
    texts = good + bad + ODD_TEXTS + ["one two three four five six seven eight nine\n" * 4]
    rows = [(i, int(i < 60), None) for i in range(100)] + [(500, 1, 1), (101, None, None)]
    got = quality_verdicts(frame(spark, texts), labels(spark, rows)).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [s for s in text.split("\n") if WORD.search(s)]
        counts = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        if r.doc_id < 120:
            assert r.kept == (r.doc_id < 60 and not r.base_failed)
    unlabelled = quality_verdicts(frame(spark, texts), labels(spark, rows).limit(0))
    assert unlabelled.where("kept = base_failed OR quality IS NOT NULL").count() == 0


def test_languages_of_held_out_texts(spark):
    pick = random.Random(9)
    vocabulary = {"en": "the and with house water great".split(), "xx": "zloty przy krzak szum wierzba".split()}
    rows = [(i, " ".join(pick.choices(vocabulary[lang], k=20)), lang) for i, lang in enumerate(["en", "xx"] * 60)]
    rows += [(900 + i, t, None) for i, t in enumerate([None, "", "12 !?", "x" * 100_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in predict_languages(docs).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows if lang)
    assert any(r.held_out for r in got.values()) and all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert predict_languages(docs.where("lang IS NULL")).where("lang_pred != 'und'").count() == 0


def test_toxicity_of_held_out_texts(spark):
    pick = random.Random(11)
    plain = [f"{a}{b}" for a in "ba ko mi lu te".split() for b in "ran sel dop".split()]
    texts = [" ".join(pick.choices(plain, k=40) + (["vilegrub"] if i % 3 == 0 else [])) for i in range(300)]
    got = toxicity_scores(frame(spark, texts + ODD_TEXTS), labels(spark, [(i, None, int(i % 3 == 0)) for i in range(300)])).collect()
    assert all(r.predicted == int(r.doc_id % 3 == 0) for r in got if r.doc_id < 300)
    assert all(0 <= r.score < 0.7 for r in got if r.doc_id >= 300) and len(got) == 300 + len(ODD_TEXTS)


def test_leaked_items_are_found_whole_and_edited(spark):
    item = "When the grey heron lands upon seven cold stones beside an old mill, who counts the feathers left behind?"
    edited = item.replace("cold", "warm").replace("old mill", "ruined mill").upper()
    filler = " ".join(f"word{i}" for i in range(50))
    texts = [filler, f"{filler} {item} {filler}", f"{filler}\n{edited}", "who counts the feathers", *ODD_TEXTS]
    items = spark.createDataFrame([(1, item), (2, None), (3, "a b"), (4, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in contaminated_documents(frame(spark, texts), items).collect()}
    assert set(got) == {(1, 1), (2, 1)}
    assert (got[1, 1].score, got[1, 1].first_word, got[1, 1].last_word) == (1.0, 50, 68)
    assert 0.8 < got[2, 1].score < 1
    assert contaminated_documents(frame(spark, texts), items.limit(0)).count() == 0


def plain_alignment(item, text):
    """The best local score of an item in a text: 1 for an equal word, a half off for any edit."""
    row, best = [0.0] * (len(text) + 1), 0.0
    for word in item:
        new = [0.0]
        for j, other in enumerate(text, 1):
            new.append(max(0, row[j - 1] + (1 if word == other else -0.5), row[j] - 0.5, new[-1] - 0.5))
        row, best = new, max(best, *new)
    return best / len(item)


def test_leaks_equal_an_alignment_of_all_pairs(spark):
    pick = random.Random(21)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [pick.choices(vocabulary, k=n) for n in (3, 4, 5, 6, 8, 11, 15, 20, 27) for _ in range(4)]
    texts = []
    for i in range(300):
        copy = list(pick.choice(items))
        for _ in range(pick.randint(0, len(copy) // 2 + 1)):
            at = pick.randrange(len(copy) + 1)
            copy[at : at + pick.randint(0, 1)] = pick.choice([[], ["new"], [pick.choice(vocabulary)]])
        texts.append(pick.choices(vocabulary, k=pick.randint(0, 15)) + copy + ["after"] * pick.randint(0, 15))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    want = {(i, k): s for i, text in enumerate(texts) for k, item in enumerate(items) if (s := plain_alignment(item, text)) >= 0.6 - 1e-9}
    got = {(r.doc_id, r.item_id): r.score for r in contaminated_documents(frame(spark, map(" ".join, texts)), benchmark).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_leaked_items_are_found_with_a_word_added_after_every_second(spark, tiny):
    benchmark = spark.read.parquet(f"{tiny}/benchmark.parquet")
    edited = F.regexp_replace("text", r"(\w+\W+\w+)\b", "$1 added")
    rows = contaminated_documents(benchmark.select(F.col("item_id").alias("doc_id"), edited.alias("text")), benchmark)
    assert rows.where("doc_id = item_id").count() == benchmark.count()


@pytest.mark.parametrize("every", [4, 5, 6])
def test_leaked_items_are_found_with_every_nth_word_changed(spark, every):
    items = [[f"item{i}word{k}" for k in range(15 + i)] for i in range(40)]
    texts = [" ".join(["before"] * 30 + [f"new{k}" if k % every == every - 1 else w for k, w in enumerate(words)] + ["after"] * 30) for words in items]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    got = contaminated_documents(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(40)]


def test_license_notices_are_found_inside_texts(spark):
    texts = ["Some prose of the day. Licensed under the\nApache License, version 2.0! More prose.", "Licensed under CC BY-NC 4.0.", "the licence of the day", *ODD_TEXTS]
    got = sorted((r.doc_id, r.license, r.dice, r.first_word, r.last_word) for r in license_notices(frame(spark, texts)).collect())
    assert got == [(0, "Apache-2.0", 1.0, 5, 12), (1, "CC-BY-NC-4.0", 1.0, 0, 6)]


def test_licenses_equal_a_look_at_every_passage(spark):
    # Made-up notices and texts, some of them edited, repeated or next to each other.
    pick = random.Random(23)
    notices = [("A", "one two three four five six seven eight"), ("B", "one two three four nine ten eleven twelve thirteen"), ("C", "red green blue red green blue black")]
    texts = []
    for _ in range(200):
        words = ["x"] * pick.randint(0, 4)
        for _ in range(pick.randint(1, 2)):
            copy = pick.choice(notices)[1].split()
            if pick.random() < 0.4:
                copy[pick.randrange(len(copy))] = "y"
            words += copy + ["z"] * pick.randint(0, 3)
        texts.append(" ".join(words))

    pairs = lambda words: Counter(zip(words, words[1:]))
    got = {}
    for r in license_notices(frame(spark, texts), notices).collect():
        got.setdefault(r.doc_id, []).append((r.license, round(r.dice, 9)))
    for i, text in enumerate(texts):
        words, best = text.split(), []
        for name, notice in notices:
            own, opening = pairs(notice.split()), tuple(notice.split()[:2])
            for lo in range(len(words)):
                if lo and tuple(words[lo - 1 : lo + 1]) in own and tuple(words[lo : lo + 2]) != opening:
                    continue
                for hi in range(lo + 2, len(words) + 1):
                    there = pairs(words[lo:hi])
                    both, all_pairs = (own & there).total(), own.total() + there.total()
                    if 2 * both >= 0.8 * all_pairs:
                        best.append((3 * both - all_pairs, name, round(2 * both / all_pairs, 9)))
        # The passage that explains most is always among those found, and nothing is found where no passage matches.
        assert bool(best) == (i in got)
        assert not best or any((name, dice) in got[i] for explained, name, dice in best if explained == max(best)[0])


def test_full_license_texts_are_found_quickly(spark):
    text = dict(_full_texts())["GPL-3.0"]
    rows = license_notices(frame(spark, [f"Some prose. {text}"] * 50)).where("last_word - first_word > 3000").collect()
    assert len(rows) == 50 and {r.license for r in rows} == {"GPL-3.0"}


def test_similar_licenses_are_told_apart(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    commons = "This work is licensed under the Creative Commons {} 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/{}/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."
    bsd = dict(NOTICES)["BSD-2-Clause"]
    cases = [
        ("GPL-2.0", gnu.format("General", 2)),
        ("GPL-3.0", gnu.format("General", 3)),
        ("LGPL-3.0", gnu.format("Lesser General", 3)),
        ("AGPL-3.0", gnu.format("Affero General", 3)),
        ("CC-BY-4.0", commons.format("Attribution", "by")),
        ("CC-BY-SA-4.0", commons.format("Attribution-ShareAlike", "by-sa")),
        ("CC-BY-NC-4.0", commons.format("Attribution-NonCommercial", "by-nc")),
        ("CC-BY-NC-ND-4.0", commons.format("Attribution-NonCommercial-NoDerivatives", "by-nc-nd")),
        ("BSD-2-Clause", bsd),
        ("BSD-3-Clause", f"{bsd} 3. Neither the name of Example Mills Ltd. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
        *((name, text) for name, text in NOTICES if len(text) > 150),
    ]
    got = {}
    for row in license_notices(frame(spark, [f"Some prose before. {text} More prose." for _, text in cases])).collect():
        got.setdefault(row.doc_id, set()).add(row.license)
    assert [(name, got.get(i)) for i, (name, _) in enumerate(cases)] == [(name, {name}) for name, _ in cases]


def test_shards_are_contiguous_gapless_and_balanced(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 97 + 1).alias("size"))
    got = balanced_shards(rows, "size", ["id"], 7).toPandas().sort_values("id")
    assert got["shard"].is_monotonic_increasing and got["shard"].nunique() == 7
    assert (got.groupby("shard")["slot"].apply(lambda s: list(s) == list(range(len(s))))).all()
    assert (got.groupby("shard")["size"].sum() - got["size"].sum() / 7).abs().max() <= 97
    assert balanced_shards(rows.limit(0), "size", ["id"], 7).count() == 0


def test_shards_of_rows_with_odd_sizes_and_names(spark):
    rows = spark.createDataFrame([(1, None, 9, "a"), (2, 5, 9, "b"), (None, 5, 9, "c"), (4, -3, 9, None), (5, 0, 9, "d")], "id int, before long, shard int, part string")
    got = balanced_shards(rows, "before", ["id"], 2)
    assert got.columns == ["id", "before", "part", "shard", "slot"]
    assert {r.part: (r.shard, r.slot) for r in got.collect()} == {"c": (0, 0), "a": (1, 0), "b": (1, 1), None: (1, 2), "d": (1, 3)}
    empty = balanced_shards(rows.where("before = 0"), "before", ["id"], 2).collect()
    assert [(r.shard, r.slot) for r in empty] == [(0, 0)]


def test_cut_texts_have_their_length_counted_anew(spark, tiny):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame([(1, "a b c\nd", 7), (2, "a b c\ne é", 9), (3, None, None)], "doc_id long, text string, n_chars long")
    got = pipeline.drop_repeated_lines(spark, docs, tiny)
    assert sorted(map(tuple, got.collect())) == [(1, "a b c\nd", 7), (2, "e é", 3), (3, None, None)]


def test_stages_decide_on_rows_whose_ids_are_missing_or_repeat(spark, tiny):
    pipeline = pytest.importorskip("corpus_pipeline")
    good, other = (" ".join(f"{w}{i}" for i in range(40)) for w in ("river", "stone"))
    item = spark.read.parquet(f"{tiny}/benchmark.parquet").where("length(text) > 120").first().text
    leak = " ".join(f"leaf{i}" for i in range(40)) + "\n" + item
    rows = [(1, good, 0), (1, good, 0), (None, "too short", 0), (None, leak, 0), (None, other, 0), (2, other, 0)]
    docs = pipeline.keep_good_quality(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), tiny).checkpoint()
    assert sorted(r.text for r in docs.collect()) == sorted([good, good, leak, other, other])
    assert sorted(r.text for r in pipeline.drop_repeated_lines(spark, docs, tiny).collect()) == sorted(["", "", good, leak, other])
    assert sorted(r.text for r in pipeline.keep_one_of_near_duplicates(spark, docs, tiny).collect()) == sorted([good, leak, other])
    assert sorted(r.text for r in pipeline.drop_benchmark_leaks(spark, docs, tiny).collect()) == sorted([good, good, other, other])


def test_stages_keep_columns_of_any_name_and_take_empty_tables(spark, tiny, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    names = ["_id", "_row", "_drops", "row_key", "own_id", "drops", "row", "id", "key"]
    docs = spark.read.parquet(f"{tiny}/documents.parquet").limit(50).withColumns({c: F.lit(f"own {c}") for c in names})
    for n in (50, 0):
        left = docs.limit(n)
        for number, (_, stage) in enumerate(pipeline.STAGES):
            stage(spark, left, tiny).write.parquet(f"{tmp_path}/{n}/{number}")
            left = spark.read.parquet(f"{tmp_path}/{n}/{number}")
        assert set(docs.columns) - {"text"} <= set(left.columns)
        assert (left.count() > 0) == (n > 0)
        assert all(left.where(F.col(c) != f"own {c}").isEmpty() for c in names)


def test_pipeline_keeps_clean_documents_and_columns(spark, tiny):
    pipeline = pytest.importorskip("corpus_pipeline")
    done = pipeline.run(spark, tiny)
    assert {"doc_id", "lang", "source", "token_ids"} <= set(done.columns)
    assert done.where("NOT restored").count() == 0
    n = spark.read.parquet(f"{tiny}/documents.parquet").count()
    assert 0.5 * n < done.count() < n
