"""Places of secrets against Python's ``re``, on made-up texts and values."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from care_density.llm import secret_scan


def expected(text: str) -> list[tuple]:
    """The spans of the fixed patterns."""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(secret_scan.ASSIGN, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer(secret_scan.ACCESS, text)]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer(secret_scan.HEX, text)]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def made_up_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    parts = ["password: ", "TOKEN='", "api_key=", "AKIA" + "Q" * 14, "é", "日本 ", "\n", "'", " ", "0a1b2c3d4e5f6a7b",
             "deadbeef", "Xy9" * 5, "plain words ", "secret"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]


def test_base_spans_equal_re(spark):
    texts = made_up_texts(1)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in secret_scan.find_secrets(df).collect():
        found = [tuple(s) for s in row["spans"] if s["kind"] != "random"]
        assert found == expected(texts[row["doc_id"]])


def test_tokens_that_no_span_overlaps(spark):
    rng = random.Random(2)

    def spans(disjoint: bool) -> list[tuple]:
        cuts = sorted(rng.sample(range(60), 12))
        pairs = list(zip(cuts[::2], cuts[1::2]))[:rng.randint(0, 6)]
        return pairs if disjoint else pairs + [(a, a + rng.randint(1, 20)) for a in rng.sample(range(60), 2)]

    rows = [(spans(True), spans(rng.random() < 0.5)) for _ in range(300)]
    kind = "array<struct<start:int,end:int>>"
    df = spark.createDataFrame(rows, f"tokens {kind}, others {kind}")
    for row in df.withColumn("free", secret_scan.apart(F.col("tokens"), F.col("others"))).collect():
        assert row["free"] == [t for t in row["tokens"]
                               if not any(b["start"] < t["end"] and t["start"] < b["end"] for b in row["others"])]


def test_a_text_with_very_many_values(spark):
    text = "\n".join(f"{i:016x} {'Zq' * 12}" for i in range(200_000))
    began = time.monotonic()
    row = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert len(row["spans"]) == 200_000 and row["spans"][-1]["start"] == 199_999 * 42
    assert time.monotonic() - began < 120
