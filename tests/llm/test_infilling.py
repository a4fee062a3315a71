"""Rearranged texts against a character-by-character version, and their way back."""

from __future__ import annotations

import hashlib
import re

from carbonledger.llm.infilling import move_middles, restore_middles

MARKED = {900: "has <P> inside", 901: "ends in <S", 902: "<", 903: "P>S>M><", 904: "<<<S <M", 905: "é<M>"}


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_with_moved_middles(spark, docs, no_docs, texts):
    more = spark.createDataFrame([*MARKED.items(), *MARKED.items(), (None, "no id"), (None, None)], "doc_id long, text string")
    moved = move_middles(docs.select("doc_id", "text").unionByName(more))
    source = [*texts.items(), *MARKED.items(), *MARKED.items(), (None, "no id"), (None, None)]

    def ordered(rows):
        return sorted(rows, key=repr)

    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in moved.collect()]
    assert ordered(got) == ordered([(k, *expected(k, v)) for k, v in source])
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    back = restore_middles(moved)
    assert back.columns == moved.columns
    assert ordered((r.doc_id, r.text) for r in back.collect()) == ordered((k, v or "") for k, v in source)
    assert move_middles(docs).count() == len(texts)
    assert restore_middles(move_middles(no_docs)).count() == 0


def test_texts_that_are_all_rearranged_or_none(docs):
    assert {r.form for r in move_middles(docs.where("text > ' '"), 100, 100).collect()} == {"spm"}
    assert {r.form for r in move_middles(docs, 0).collect()} == {"plain"}
