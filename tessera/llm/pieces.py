"""SentencePiece encoding and decoding with a model's own pieces, words sharing the work of common prefixes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.pretokens import SPACE_MARK, HashTable, load_model, pretokens, strings
from tessera.llm.text import text_slices

_CACHE_BITS = 21
_CACHE_TOKENS = 1 << 24
_CACHE_PAIRS = 1 << 20


class PieceEncoder:
    """Encodes marked words by a Viterbi pass over the trie of their prefixes.

    A BPE model does not choose the pieces with the best total score; it merges
    the best-scored neighbours first.  That order forbids some pieces to stand
    beside each other, and of all ways to cut a word exactly one has only
    allowed neighbours.  So the forward state of a prefix is the last piece of
    its one allowed cut, and it extends the state of a shorter prefix.
    """

    def __init__(self, model: bytes):
        loaded = load_model(model)
        ids = range(loaded.vocab_size())
        plain = [i for i in ids if not (loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i))]
        self.ids = {loaded.id_to_piece(i): [i] for i in plain}
        self.score = {loaded.id_to_piece(i): loaded.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        self.bytes = {int(loaded.id_to_piece(i)[1:-1], 16): i for i in ids if loaded.is_byte(i)}
        self.unknown = loaded.unk_id()
        self.allowed: dict[tuple[str, str], bool] = {}
        raw = {i: loaded.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in plain}
        raw |= {i: bytes([b]) for b, i in self.bytes.items()} | {self.unknown: " ⁇ ".encode()}
        spelled = [raw.get(i, b"") for i in ids]
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_to = np.cumsum([0, *map(len, spelled)])

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of every word.  In sorted order the words walk their trie depth first."""
        out, before, last = {}, "", [""]
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - self.longest), end - 1):
                    piece = word[start:end]
                    if piece in self.score and (self.allowed.get((last[start], piece)) or self._may_follow(last[start], piece)):
                        break
                else:
                    piece = word[end - 1]
                last.append(piece)
            cut, end = [], len(word)
            while end:
                cut.append(last[end])
                end -= len(last[end])
            out[word] = [i for piece in reversed(cut) for i in self.ids.get(piece) or self._spell(piece)]
            before = word
        return out

    def _may_follow(self, left: str, piece: str) -> bool:
        known = self.allowed.get((left, piece))
        if known is None:
            if len(self.allowed) >= _CACHE_PAIRS:
                self.allowed.clear()
            known = self.allowed[left, piece] = self._merge(left + piece) == ([left, piece] if left else [piece])
        return known

    def _merge(self, text: str) -> list[str]:
        """Cut a short string by its merges: the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(pairs)
            if best == -np.inf:
                break
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _spell(self, char: str) -> list[int]:
        return [self.bytes[b] for b in char.encode()] if self.bytes else [self.unknown]


class _Worker:
    """A Python worker's encoder, with the token ids of words it has met."""

    def __init__(self, model: bytes):
        self.encoder = PieceEncoder(model)
        self.forget()

    def forget(self) -> None:
        self.where, self.size = HashTable(_CACHE_BITS), 0
        self.tokens = np.empty(_CACHE_TOKENS, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self.size > _CACHE_TOKENS * 3 // 4:
            self.forget()
        words = pretokens(texts)
        place, known = self.where.get(words.hashes)
        new = np.flatnonzero(~known)
        if new.size:
            keys, at, back = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            marked = [SPACE_MARK + w.replace(" ", SPACE_MARK) for w in strings(words, new[at])]
            ids = self.encoder.encode(marked)
            runs = [ids[w] for w in marked]
            length = np.array([len(r) for r in runs])
            flat = np.fromiter((i for r in runs for i in r), np.int32, length.sum())
            if self.size + len(flat) > len(self.tokens):
                self.tokens = np.concatenate([self.tokens[: self.size], np.empty(len(flat), np.int32)])
            self.tokens[self.size : self.size + len(flat)] = flat
            found = (self.size + np.cumsum(length) - length) << 32 | length
            self.size += len(flat)
            self.where.put(keys, found)
            place[new] = found[back]
        length = place & 0xFFFFFFFF
        done = np.concatenate([[0], np.cumsum(length)])
        return pa.ListArray.from_arrays(pa.array(done[words.first].astype(np.int32)), pa.array(gather(self.tokens, place >> 32, length)))

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The texts of token ids; a byte that is no part of a character becomes U+FFFD."""
        at, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy()
        start = self.encoder.spelled_to[ids]
        length = self.encoder.spelled_to[ids + 1] - start
        ends = np.concatenate([[0], np.cumsum(length)])
        first = at[:-1][np.diff(at) > 0]
        start[first] += 1  # the space that encoding put before the text
        length[first] -= 1
        ends = np.concatenate([[0], np.cumsum(length)])[at]
        raw = gather(self.encoder.spelling, start, length)
        texts = pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]`` end to end."""
    return values[np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())]


@lru_cache(maxsize=2)
def _worker(model: bytes) -> _Worker:
    return _Worker(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Replace ``text`` by ``token_ids``, ``n_tokens`` and ``restored``.

    The ids are those of the SentencePiece library for the whole text, without
    begin and end tokens; ``restored`` tells whether decoding them gives the text
    back.  A null text has no tokens and null in ``restored``.  All other
    columns stay; columns that already have one of the new names are replaced.
    """
    new = ["token_ids", "n_tokens", "restored"]
    rest = [c for c in docs.columns if c not in ("text", *new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = _worker(model)
        for rows in text_slices(batches):
            tokens = worker.encode(rows.column("text"))
            made = [tokens, pc.cast(pc.list_value_length(tokens), pa.int64()), pc.equal(worker.decode(tokens), rows.column("text").cast(pa.string()))]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in rest), *made], [*rest, *new])

    source = docs.select(*rest, "text")
    schema = source.drop("text").schema.add("token_ids", T.ArrayType(T.IntegerType())).add("n_tokens", "long").add("restored", "boolean")
    return source.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace ``token_ids`` by the ``text`` they spell; null ids give an empty text."""
    rest = [c for c in encoded.columns if c not in ("text", "token_ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            tokens = rows.column("token_ids")
            tokens = pa.array([x or [] for x in tokens.to_pylist()], pa.list_(pa.int32())) if tokens.null_count or tokens.offset else tokens
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in rest), _worker(model).decode(tokens)], [*rest, "text"])

    source = encoded.select(*rest, "token_ids")
    return source.mapInArrow(run, source.drop("token_ids").schema.add("text", "string"))
