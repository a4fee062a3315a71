"""Exact copies, near copies, repeated lines and similar vectors against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import pytest
from conftest import lower

from carbonledger.llm.components import connected_components
from carbonledger.llm.exact_copies import find_copies
from carbonledger.llm.near_copies import find_near_copies
from carbonledger.llm.repeated_lines import drop_repeated_lines
from carbonledger.llm.vector_copies import find_similar_vectors


def components(nodes, links):
    """Smallest reachable node of each node."""
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_connected_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(500, 530)]
    links += [(900 + i, 999) for i in range(50)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == components({n for a, b in links if a != b for n in (a, b)}, links)


@pytest.mark.parametrize("key_bytes", [16, 1])
def test_exact_copies(docs, texts, key_bytes):
    """Also with keys of one byte, where different blocks collide until a seed parts them."""
    chosen = docs if key_bytes == 16 else docs.where("doc_id IN (5, 6, 7, 8, 14)")
    ids = [r.doc_id for r in chosen.select("doc_id").collect()]
    groups = defaultdict(list)
    for k in ids:
        groups[lower(texts[k])].append(k)
    want = sorted((k, max(g), len(g), k == max(g)) for g in groups.values() for k in g)
    assert sorted(map(tuple, find_copies(chosen, key_bytes).collect())) == want


def test_exact_copies_of_odd_tables(docs, no_docs):
    assert find_copies(no_docs).count() == 0
    twice = docs.where("doc_id < 4")
    assert sorted(find_copies(twice.union(twice)).collect()) == sorted(find_copies(twice).collect())


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_copies(docs, texts, words, percent):
    sets = {}
    for k, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[k] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = components(sets, links)
    want = sorted((k, len(s), root[k], root[k] == k) for k, s in sets.items())
    assert sorted(map(tuple, find_near_copies(docs, words, percent).collect())) == want


def test_near_copies_without_documents(no_docs):
    assert find_near_copies(no_docs).count() == 0


def test_repeated_lines(docs, no_docs, texts):
    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for k, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(k)
    want = []
    for k, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == k]
        want.append((k, len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert sorted(map(tuple, drop_repeated_lines(docs).collect())) == sorted(want)
    assert any(n for _, _, n, _ in want)
    assert drop_repeated_lines(no_docs).count() == 0


def test_similar_vectors(spark):
    rng = random.Random(4)
    rows = [(0, None, 1), (1, [], 1), (2, [0.0, 0.0, 0.0], 1), (3, [1.0, None, 0.0], 1), (4, [float("nan"), 1.0, 0.0], 1),
            (5, [float("inf"), 1.0, 0.0], 1), (6, [1.0, 0.0, 0.0], None), (7, [1.0, 0.0], 1), (8, [2.0, 0.0], 1)]
    centres = [[rng.gauss(0, 1) for _ in range(9)] for _ in range(6)]
    for i in range(9, 220):
        spread = rng.choice([0, 0.05, 0.2])
        rows.append((i, [float(round(x + rng.gauss(0, spread), 3)) for x in rng.choice(centres)], rng.choice([1, 2, None])))
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, home string")
    vectors = {r.vec_id: (r.label, r.embedding) for r in table.collect()}

    def linked(a, b):
        (la, x), (lb, y) = vectors[a], vectors[b]
        if la is None or la != lb or not x or not y or len(x) != len(y):
            return False
        if any(v is None or not math.isfinite(v) for v in (*x, *y)) or not any(x) or not any(y):
            return False
        return sum(p * q for p, q in zip(x, y)) / math.sqrt(sum(p * p for p in x) * sum(q * q for q in y)) >= 0.98

    links = [(a, b) for a in vectors for b in vectors if a < b and linked(a, b)]
    root = components(vectors, links)
    want = sorted((k, sum(k in pair for pair in links), root[k], root[k] == k) for k in vectors)
    assert sorted(map(tuple, find_similar_vectors(table).collect())) == want
    assert len(find_similar_vectors(table.where("vec_id < 3")).collect()) == 3
    assert find_similar_vectors(table.limit(0)).count() == 0


def test_repeated_lines_of_texts_that_share_an_id(spark):
    """Made-up texts: one document comes twice and with another, shorter text."""
    menu = "A menu line that many pages share"
    rows = [(1, f"own\n{menu}"), (1, f"own\n{menu}"), (1, menu), (2, f"{menu}\nmore\n{menu}"), (3, menu), (None, menu)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, 2, 1, "own"), (1, 2, 1, "own"), (1, 1, 1, ""), (2, 3, 2, "more"), (3, 1, 0, menu), (None, 1, 0, menu)], key=repr)
