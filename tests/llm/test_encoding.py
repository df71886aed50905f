"""Remembered pieces against the tokenizers library on whole texts."""

from __future__ import annotations

import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from care_density.llm import encoding

# Made up: words, contractions, kinds of white space, control characters, several scripts, an added token.
PARTS = ["a", "ll", "Z", "1", "9", "\xb2", "\xbd", ".", ",", "_", "'", "'s", "'re", "\u2019", " ", " ", "  ",
         "\n", "\n\n", "\r", "\t", "\v", "\x00", "\x1c", "\x7f", "\x85", "\xa0", "\u1680", "\u2003", "\u2028",
         "\u202f", "\u205f", "\u3000", "\u200b", "\u0301", "\xe9", "\xe0", "\u0430", "\u65e5", "\U0001f600",
         "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_json(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def made_up_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    texts = ["", "a  ", "  b", "\n", "", "\n\n", "c", " ", ""]
    for _ in range(20):
        some = rng.sample(PARTS, rng.randint(2, len(PARTS)))
        texts += ["".join(rng.choices(some, k=rng.randint(0, 40))) for _ in range(200)]
    return texts


def whole_texts(tokenizer_json: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_pieces_give_the_ids_of_whole_texts(tokenizer_json, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_PIECES", 5000)
    encoder = encoding.TextEncoder(tokenizer_json)
    for seed in range(3):
        texts = made_up_texts(seed)
        assert encoder.encode(pa.array(texts)).to_pylist() == whole_texts(tokenizer_json, texts)
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []


def test_other_tokenizers_encode_whole_texts(tokenizer_json):
    spec = json.loads(tokenizer_json)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    spec["normalizer"] = {"type": "Lowercase"}
    texts = made_up_texts(9)
    found = encoding.TextEncoder(json.dumps(spec)).encode(pa.array(texts)).to_pylist()
    assert found == whole_texts(json.dumps(spec), texts)


def test_each_different_piece_is_encoded_once(tokenizer_json, monkeypatch):
    encoder, learned = encoding.TextEncoder(tokenizer_json), []
    learn = encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda pieces: (learned.extend(pieces.to_pylist()), learn(pieces)))
    encoder.encode(pa.array(["one two, two", "été two\nthree 3"]))
    encoder.encode(pa.array(["two, three one 3 two four"] * 100))
    assert sorted(learned) == sorted(["one", " two", ",", "été", "\n", "three", " 3", "two", " three", " one", " four"])
