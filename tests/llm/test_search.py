"""Lexical search against its formula in plain Python, on small made-up texts."""

from __future__ import annotations

import math
import random
import re

import pytest

from care_density.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    bags = [(doc_id, plain_terms(text)) for doc_id, text in docs]
    bags = [(doc_id, own) for doc_id, own in bags if own]
    n_docs, n_terms = len(bags), sum(len(own) for _, own in bags)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, own in bags:
            m, score = 100 - 25 + 25 * len(own) * n_docs // n_terms, 0
            for term in plain_terms(text):
                df = sum(term in other for _, other in bags)
                tf = own.count(term)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:20])]
    return sorted(out)


@pytest.mark.parametrize("cells, item_terms", [(4_000_000, 2_000_000), (50, 10)])
def test_search_equals_brute_force(spark, monkeypatch, cells, item_terms):
    """Also where items and documents are taken in several portions."""
    monkeypatch.setattr(search, "CELLS", cells)
    monkeypatch.setattr(search, "ITEM_TERMS", item_terms)
    rng = random.Random(3)
    words = ["Été", "a_b", "x1", "Zed", "日本", "don't", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 3, 20, 200])))) for i in range(150)]
    docs += [(i, "copy of w1 w2, w3!") for i in range(1000, 1060)] + [(2000, None), (2001, " .,-\x7f ")]
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(12)]
    items += [(50, "w1 W1 copy"), (51, None), (52, "nowhere"), (53, "copy")]
    found = search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                          spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items)


def test_empty_tables_give_no_row(spark):
    docs = spark.createDataFrame([(1, "a"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
    assert [r["doc_id"] for r in search.search(docs, items).orderBy("rank").collect()] == [1, None]
