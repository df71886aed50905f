"""Exact, line and near-duplicate removal against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from care_density.llm import corpus, exact_dedup, line_dedup, near_dedup

DOCS = "doc_id long, text string, source string, points int"


def made_up_documents(seed: int) -> list[tuple]:
    """Made-up texts with exact copies, near copies, shared passages and blanks."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=60)
    texts = [None, "", "  \n", "one two", "One  two", "one two three", "x" * 3000]
    for _ in range(40):
        own = rng.choices(words, k=rng.randint(5, 120))
        texts.append(" ".join(own))
        if rng.random() < 0.4:
            texts.append(" ".join(own + passage))
        for _ in range(rng.choice([0, 0, 1, 6])):
            near = list(own)
            near[rng.randrange(len(near))] = "changed"
            texts += [" ".join(near), "\n".join(near)]
    rng.shuffle(texts)
    return [(i, text, f"s{i % 7}", i) for i, text in enumerate(texts)]


def test_exact_groups_equal_brute_force(spark):
    rows = made_up_documents(1)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    expected = {doc_id: (min(members)[1], len(members), doc_id == min(members)[1],
                         hashlib.sha256(bare.encode()).hexdigest())
                for bare, members in groups.items() for _, doc_id in members}
    found = exact_dedup.exact_groups(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected and len(found) == len(rows)


def test_grace_hashing_splits_into_files_until_contents_fit():
    contents = [f"text {i % 500}".encode() * 20 for i in range(2000)]
    rows = [(hashlib.sha256(c).digest(), c, [i], [len(c)], 0) for i, c in enumerate(contents)]
    found = list(exact_dedup.grace_hash(rows, limit=4000))
    assert sorted(ids[0] for _, _, ids, _ in found) == list(range(2000))
    assert len({(digest, variant) for digest, variant, *_ in found}) == 500


def test_different_contents_with_one_digest_stay_apart():
    rows = [(b"0" * 32, content, [i], [1], 0) for i, content in enumerate([b"a", b"b", b"a", b"c"])]
    variants = [variant for _, variant, *_ in exact_dedup.grace_hash(rows)]
    assert variants[0] == variants[2] and len(set(variants)) == 3


def linked_components(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
                if linked and label[a] < label[b]:
                    label[b], changed = label[a], True
    return {doc_id: (len(own), label[doc_id]) for doc_id, own in sets.items()}


@pytest.mark.parametrize("in_one_task", [2000, 3])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, in_one_task):
    """Also when groups are too large for one task and joined in steps."""
    monkeypatch.setattr(near_dedup, "GROUP_DOCUMENTS", in_one_task)
    rows = made_up_documents(2)
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == linked_components(rows)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_shared_lines_go_from_all_but_the_first_document(spark):
    rows = [(i, f"own line {i}\n  All rights reserved.\n\nend {i}", f"s{i}", i) for i in range(12)]
    rows += [(50, "All rights reserved.", "s1", 0), (51, None, "s2", 0), (52, "", None, 0)]
    rows += [(60 + i, f"few sites\nown {i}", f"s{i}", 0) for i in range(4)]
    out = {r["doc_id"]: r["text"] for r in
           line_dedup.remove_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert out[0] == rows[0][1]
    assert all(out[i] == f"own line {i}\n\nend {i}" for i in range(1, 12))
    assert (out[50], out[51], out[52]) == ("All rights reserved.", None, "")
    assert all(out[60 + i] == f"few sites\nown {i}" for i in range(4))


def test_links_between_documents_of_two_pivots_are_found():
    # Sets in a chain: each links to the next only, and both ends come first.
    chain = [np.arange(start, start + 100, dtype=np.uint64) for start in (0, 30, 10, 20)]
    links = near_dedup.join_region(np.arange(4), np.full(4, 100), chain, 80)
    reached = {0}
    for _ in links:
        reached |= {n for link in links if reached & set(link) for n in link}
    assert reached == {0, 1, 2, 3}


def test_one_row_of_near_duplicates_stays_where_ids_repeat(spark):
    one, two = (" ".join(f"{word}{i}" for i in range(40)) for word in "ab")
    rows = [(5, one), (5, one), (5, two), (3, one), (7, "alone"), (None, two), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(3, one), (5, two), (7, "alone"), (8, None), (8, None)]
