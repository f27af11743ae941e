"""The parts of a text that a SentencePiece model encodes independently, and hash tables over them."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tessera.llm.text import TextBytes, Words, bucket

SPACE_MARK = "▁"


@lru_cache(maxsize=4)
def load_model(model: bytes) -> SentencePieceProcessor:
    """The model, loaded once in each Python worker.

    Texts are cut at spaces, which is exact only if no piece joins a space to
    what stands before it and spaces are kept as they are; other models raise.
    """
    loaded = SentencePieceProcessor(model_proto=model)
    pieces = (loaded.id_to_piece(i) for i in range(loaded.vocab_size()))
    if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces) or loaded.encode(" a  b", out_type=str)[0][0] != SPACE_MARK or loaded.decode(loaded.encode(" a  b")) != " a  b":
        raise ValueError("the model does not encode words independently")
    return loaded


def read_model(path: str) -> bytes:
    """A model file's bytes; they travel with the tasks, so executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def pretokens(texts: pa.Array) -> Words:
    """Cut texts before every run of spaces.

    One space of the run is left out, as the model puts one before whatever it
    encodes; so a word's bytes are the same at a text's start and inside it.
    A last word without bytes is a single space at a text's end.  The space
    mark itself reads as a space, as it does in the library.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if pc.any(pc.match_substring(texts, SPACE_MARK)).as_py():
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
    text = TextBytes.of(texts)
    begin, stop = text.offsets[:-1], text.offsets[1:] - 1
    space = text.data[:-8] == ord(" ")
    cut = space & ~np.concatenate([[False], space[:-1]])
    cut[stop] = False
    cut[begin[begin < stop]] = True
    start = np.flatnonzero(cut)
    first = np.searchsorted(start, text.offsets)
    end = np.append(start[1:], 0)
    full = first[1:] > first[:-1]
    end[first[1:][full] - 1] = stop[full]
    inner = np.ones(len(start), bool)
    inner[first[:-1][full]] = False
    start[inner] += 1
    return Words(text, start, end, first)


def strings(words: Words, which: np.ndarray) -> list[str]:
    data = words.text.data
    return [data[s:e].tobytes().decode() for s, e in zip(words.start[which].tolist(), words.end[which].tolist())]


class HashTable:
    """Numbers by 64-bit key in ``2 ** bits`` slots; of two keys for one slot the later stays."""

    def __init__(self, bits: int):
        self.bits = bits
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.zeros(1 << bits, np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values, and whether each key was there."""
        slot = bucket(keys, self.bits)
        return self.values[slot], self.keys[slot] == keys

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        slot = bucket(keys, self.bits)
        self.keys[slot], self.values[slot] = keys, values
