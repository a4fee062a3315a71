"""Token counts, ids and packing against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carbonledger.llm.byte_bpe import ByteBpe
from carbonledger.llm.packing import pack_documents, plan_sequences
from carbonledger.llm.token_codec import decode_ids, encode_texts
from carbonledger.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def expected(texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    return {k: library.encode(v or "", add_special_tokens=False).ids for k, v in texts.items()}


def test_ids_of_random_characters_equal_the_library(tokenizer):
    rng, library = random.Random(5), Tokenizer.from_file(tokenizer)
    parts = ["a", "'", "'s", "'re", "ll", " ", "  ", "\n", "\t", "1", "²", "é", "!", "<|endoftext|>", "<|endof", "text|>",
             " ", "　", "中", "😀", "á", "\x1c", "\x85", "the", "aaaa", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    got = ByteBpe.load(tokenizer).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert got.ids[got.starts[i] : got.starts[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_token_counts(docs, no_docs, texts, tokenizer, expected):
    got = {r.doc_id: r for r in count_tokens(docs, tokenizer, limit=100).collect()}
    assert got.keys() == texts.keys()
    for k, r in got.items():
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[k] or "").encode()), len(expected[k]), len(expected[k]) > 100)
    assert count_tokens(no_docs, tokenizer).count() == 0


def test_encoding_round_trip(docs, no_docs, texts, tokenizer, expected):
    got = decode_ids(encode_texts(docs, tokenizer), tokenizer).collect()
    assert len(got) == len(texts)
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == expected[r.doc_id] and r.n_tokens == len(expected[r.doc_id])
        assert r.text == (texts[r.doc_id] or "")
    assert decode_ids(encode_texts(no_docs, tokenizer), tokenizer).count() == 0


@pytest.mark.parametrize("capacity", [16, 1024])
def test_packing_places_every_token_once(docs, tokenizer, expected, capacity):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer, capacity).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == expected.keys()
    for k, found in pieces.items():
        ids, at = np.array([*expected[k], 2], "<u4"), 0
        for n, r in enumerate(sorted(found, key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(ids[at : at + r.length].tobytes()))
            assert n == 0 or r.length == capacity
            at += r.length
        assert at == len(ids)
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= capacity
    least = -(-sum(len(x) + 1 for x in expected.values()) // capacity)
    assert len(sequences) <= 1.05 * least + 1


def test_packing_without_documents(no_docs, tokenizer):
    assert pack_documents(no_docs, tokenizer).count() == 0


def test_plan_of_a_large_histogram_is_near_the_least_number():
    rng = np.random.default_rng(1)
    histogram = Counter(np.clip(rng.lognormal(3.5, 1, 50_000), 1, 128).astype(int).tolist())
    plan, placed = plan_sequences(histogram, 128), Counter()
    for chosen, copies in plan:
        assert copies > 0 and sum(n * k for n, k in chosen.items()) <= 128
        for n, k in chosen.items():
            placed[n] += k * copies
    assert placed == histogram
    assert sum(copies for _, copies in plan) <= 1.01 * sum(n * k for n, k in histogram.items()) / 128
