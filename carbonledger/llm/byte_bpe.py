"""Byte-level BPE over whole Arrow columns.

A column of texts is cut into pre-tokens (letters, digits, other signs and
white space, each with at most one leading blank), the distinct pre-tokens
are encoded once, and the results are joined back by position.

Merging is synchronous by rank: the pre-tokens lie one after another in one
integer array, and every pass finds the lowest-ranked pair of each pre-token
and merges all its occurrences at once. A pre-token leaves the array when none
of its pairs can be merged. A merged symbol always ranks behind its parts, so
this gives the same ids as merging one pair at a time.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa

LETTER, DIGIT, SPACE, OTHER = range(4)
NO_RANK = np.int32(2**31 - 1)
#: Code points that Unicode calls white space.
WHITE_SPACE = (*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
        dtype=np.uint8,
        count=sys.maxunicode + 1,
    )
    table[list(WHITE_SPACE)] = SPACE
    return table


def printable_bytes() -> dict[str, int]:
    """The characters by which a vocabulary file writes the 256 byte values."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class Encoded:
    """Token ids of a column: text i has ``ids[starts[i]:starts[i + 1]]``."""

    ids: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class ByteBpe:
    """The tables of a byte-level BPE vocabulary; small enough to broadcast."""

    pieces: list[bytes]
    byte_ids: np.ndarray
    #: Open-addressing table of the mergeable pairs: key, rank and merged id.
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    probes: int
    special: dict[bytes, int] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        """Read a tokenizer JSON file with a byte-level BPE model."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        values = printable_bytes()
        vocab = spec["model"]["vocab"]
        special = {t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])}
        pieces = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for text, i in vocab.items():
            pieces[i] = bytes(values[c] for c in text)
        for text, i in special.items():
            pieces[i] = text
        byte_ids = np.zeros(256, np.int32)
        for c, b in values.items():
            byte_ids[b] = vocab[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, merged = (np.array([vocab[t] for t in column], np.int64) for column in
                               ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
        return cls(pieces, byte_ids, *_pair_table(left, right, merged), special)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        words, codes, starts = self.pre_tokens(texts)
        _, lengths = self._encode_words(words, keep_ids=False)
        total = np.concatenate(([0], np.cumsum(lengths[codes])))
        return np.diff(total[starts])

    def encode(self, texts: pa.Array) -> Encoded:
        """Token ids of each text; null counts as empty."""
        words, codes, starts = self.pre_tokens(texts)
        ids, lengths = self._encode_words(words, keep_ids=True)
        first = np.cumsum(lengths) - lengths
        sizes = lengths[codes]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        place = np.arange(ends[-1], dtype=np.int64) + np.repeat(first[codes] - ends[:-1], sizes)
        return Encoded(ids[place], ends[starts])

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a sequence of ids, in UTF-8."""
        text = b"".join(map(self.pieces.__getitem__, ids.tolist()))
        return text.decode("utf-8", "replace").encode()

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Distinct pre-tokens, each pre-token's place among them, and each text's first pre-token."""
        data, offsets = text_bytes(texts)
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        byte_at = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
        n = len(points)
        if not n:
            return pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        edges, inside = [offsets[:-1][np.diff(offsets) > 0]], []
        for text in self.special:
            found = _occurrences(data, offsets, text)
            edges += [found, found + len(text)]
            inside += [(np.searchsorted(byte_at, p), np.searchsorted(byte_at, p + len(text))) for p in found]
        edge = np.zeros(n + 3, bool)
        edge[np.searchsorted(byte_at, np.concatenate(edges))] = True
        edge[n:] = True
        start = _pre_token_starts(points, edge)
        for a, b in inside:
            start[a + 1 : b] = False
        at = byte_at[np.flatnonzero(start)]
        words = pa.StringArray.from_buffers(
            len(at), pa.py_buffer(np.append(at, len(data)).astype(np.int32)), pa.py_buffer(data)
        ).dictionary_encode()
        return words.dictionary, words.indices.to_numpy(), np.searchsorted(at, offsets)

    def _encode_words(self, words: pa.Array, keep_ids: bool) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(words)
        lengths = np.diff(offsets).astype(np.int64)
        symbols, owner = self.byte_ids[data], np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        special = {}
        for text, i in self.special.items():
            hit = np.flatnonzero(lengths == len(text))
            special |= {int(k): i for k in hit if data[offsets[k] : offsets[k + 1]].tobytes() == text}
        if special:
            rest = ~np.isin(owner, list(special))
            symbols, owner = symbols[rest], owner[rest]
        done = [(np.array(list(special), np.int32), np.array(list(special.values()), np.int32))]
        while len(symbols):
            rank, merged = self._ranks(symbols, owner)
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            size = np.diff(np.append(first, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            open_ = best != NO_RANK
            if not open_.all():
                done.append((owner[~open_], symbols[~open_]))
                symbols, owner, rank, merged, best = (x[open_] for x in (symbols, owner, rank, merged, best))
            hit = _without_overlaps(np.flatnonzero(rank == best))
            symbols[hit] = merged[hit]
            stays = np.ones(len(symbols), bool)
            stays[hit + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        owner = np.concatenate([o for o, _ in done])
        counts = np.bincount(owner, minlength=len(words)).astype(np.int64)
        if not keep_ids:
            return np.zeros(0, np.int32), counts
        return np.concatenate([s for _, s in done])[np.argsort(owner, kind="stable")], counts

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each symbol with its right neighbour in the same pre-token."""
        rank, merged = np.full(len(symbols), NO_RANK), np.zeros(len(symbols), np.int32)
        at = np.flatnonzero(owner[1:] == owner[:-1])
        key = _pair_key(symbols[at], symbols[at + 1])
        slot = _slot(key, len(self.pair_keys))
        for _ in range(self.probes):
            found = self.pair_keys[slot]
            hit = found == key
            rank[at[hit]], merged[at[hit]] = self.pair_ranks[slot[hit]], self.pair_ids[slot[hit]]
            rest = ~hit & (found >= 0)
            if not rest.any():
                break
            at, key, slot = at[rest], key[rest], (slot[rest] + 1) % len(self.pair_keys)
        return rank, merged


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column, and where each text begins in them; null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1] \
        if offsets and len(texts) else np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def _occurrences(data: np.ndarray, offsets: np.ndarray, text: bytes) -> np.ndarray:
    """Where ``text`` begins, without overlaps and within one text."""
    whole, found, at = data.tobytes(), [], 0
    while (at := whole.find(text, at)) >= 0:
        end = offsets[np.searchsorted(offsets, at, side="right")]
        inside = at + len(text) <= end
        found += [at] if inside else []
        at += len(text) if inside else 1
    return np.array(found, np.int64)


def _pre_token_starts(points: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin. ``edge`` marks where texts begin, and has three more places."""
    n = len(points)
    kind = character_classes()[points]
    start = edge.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # The last white-space character before a word stands alone; a blank joins the word.
    word = 1 + np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~edge[1:n])
    start[word - 1] = True
    start[word] = points[word - 1] != ord(" ")
    padded = np.concatenate((points, np.zeros(3, np.uint32)))
    quote = np.flatnonzero((points == ord("'")) & start[:n])
    for ending in CONTRACTIONS:
        hit = quote
        for k, letter in enumerate(ending, 1):
            hit = hit[(padded[hit + k] == ord(letter)) & ~edge[hit + k]]
        start[hit + 1] = False
        start[hit + 1 + len(ending)] = True
    return start[:n]


def _without_overlaps(hit: np.ndarray) -> np.ndarray:
    """Of pairs that begin at neighbouring places, as in a run of one symbol, every other one."""
    if len(hit) < 2:
        return hit
    order = np.arange(len(hit))
    begins = np.concatenate(([True], hit[1:] != hit[:-1] + 1))
    return hit[(order - np.maximum.accumulate(np.where(begins, order, 0))) % 2 == 0]


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


def _slot(key: np.ndarray, size: int) -> np.ndarray:
    return ((key * 0x9E3779B1 + (key >> 32) * 0x85EBCA6B) >> 7) & (size - 1)


def _pair_table(left: np.ndarray, right: np.ndarray, merged: np.ndarray):
    size = 1 << int(np.ceil(np.log2(4 * max(2, len(left)))))
    keys, ranks, ids = np.full(size, -1, np.int64), np.zeros(size, np.int32), np.zeros(size, np.int32)
    key = _pair_key(left, right)
    probes = 1
    for rank, (k, at, i) in enumerate(zip(key.tolist(), _slot(key, size).tolist(), merged.tolist())):
        tries = 1
        while keys[at] >= 0:
            at, tries = (at + 1) % size, tries + 1
        keys[at], ranks[at], ids[at] = k, rank, i
        probes = max(probes, tries)
    return keys, ranks, ids, probes + 1
