"""BPE coding against the tokenizers library, and the round trip."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
from tokenizers import Tokenizer

from care_density.llm import bpe

# Made up: white space in odd places, added tokens, runs, signs, several scripts.
ODD_TEXTS = ["", " ", "   x", "a" * 5001, "  \x1c\x1f　x\x85 <|endoftext|>hi<|endoftext|>",
             "<|endoftext|>", "don't  we'll\n\n 12 ab\t\t", "日本語 \U0001f600\U0001f600 é",
             "a \nb\n c   d", " 's 're"]


def test_encoding_equals_the_tokenizers_library(spark, tokenizer_file):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("ab  \n\t.'s1é") for _ in range(rng.randint(0, 60)))
                         for _ in range(500)]
    df = spark.createDataFrame([*enumerate(texts), (-1, None), (0, "")], "id long, text string")
    rows = bpe.decode(bpe.encode(df, tokenizer_file), tokenizer_file).collect()
    expected = Tokenizer.from_file(tokenizer_file)
    assert len(rows) == len(texts) + 2
    for row in rows:
        ids = expected.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == expected.decode(ids, skip_special_tokens=False)


def test_empty_table_and_clashing_column(spark, tokenizer_file):
    df = spark.createDataFrame([("a b", 1)], "text string, token_ids int")
    assert bpe.encode(df, tokenizer_file).columns == ["text", "token_ids"]
    assert bpe.encode(df.where("false"), tokenizer_file).count() == 0


def test_memory_for_each_merged_symbol_is_bounded(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        merger = bpe.PairMerger(file.read())
    letters = np.random.default_rng(4).choice(np.frombuffer(b"etaoinshr", np.uint8), 3_000_000)
    letters[::6] = 0xFF     # ends a word
    symbols = merger.byte_id[letters]
    tracemalloc.start()
    try:
        merger.merge(symbols)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 45 * len(symbols)
