"""Byte-level BPE encoding and decoding with a pair occurrence index.

A tokenizer file gives the vocabulary and the ranked merges.  Inside a task,
texts are cut at spaces; every piece not met before in the partition joins one
symbol sequence, and an index maps each mergeable pair of neighbouring symbols
to all its positions there.  The active ranks are applied in ascending order,
each to all its positions at once, which changes only the lists of the pairs
beside them.  So a piece is merged once per partition however often it occurs,
and no step rescans the sequence.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The word pattern of byte-level BPE: contractions, letters, numbers, other
# signs (each with one leading space), then runs of white space.  Texts hold no
# lone surrogates, so two of them can mark ends; they encode as one byte each.
PIECE_END, WORD_END = "\udcfe", "\udcff"
WORD = regex.compile(
    PIECE_END + r"|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^\p{{White_Space}}\p{{L}}\p{{N}}{PIECE_END}]+"
    rf"|\p{{White_Space}}+(?![^\p{{White_Space}}{PIECE_END}])|\p{{White_Space}}+")

# A space that follows white space: such texts are not cut at their spaces.
SPACE_RUN = re.compile(r"\s ")

CHUNK_CHARS = 2_000_000     # characters whose token ids are gathered at once
LEARNED_CHARS = 8_000_000   # characters whose new pieces are merged together
REMEMBERED_PIECES = 500_000
CUT_PIECES = 50_000         # new pieces that are cut into words at once
INDEXED_SYMBOLS = 1_000_000  # places whose pairs are looked up at once


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in tokenizer files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in printable}
    hidden = [b for b in range(256) if b not in set(printable)]
    return table | {chr(256 + i): b for i, b in enumerate(hidden)}


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class PairMerger:
    """Merges pieces of text by rank.  Built from the text of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        to_byte = byte_characters()
        vocab = spec["model"]["vocab"]
        self.token_bytes = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items()}
        self.byte_id = np.full(256, -1, np.int32)   # bytes that UTF-8 never has end a word
        for char, b in to_byte.items():
            if b < 0xFE:
                self.byte_id[b] = vocab[char]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair
                 for pair in spec["model"]["merges"]]
        self.merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64)
        made = {int(new): rank for rank, new in enumerate(self.merges[:, 2])}
        if len(made) < len(pairs) or any(made.get(int(x), -1) >= rank for rank, pair
                                         in enumerate(self.merges) for x in pair[:2]):
            raise ValueError("a merge uses a token that a later merge makes")
        keys = self.merges[:, 0] << 32 | self.merges[:, 1]
        self.rank_order = np.argsort(keys)
        self.rank_keys = keys[self.rank_order]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that absorb neighbouring text are not supported")
        self.token_bytes.update({i: text.encode() for text, i in self.added.items()})
        self.added_pattern = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")")
        self.forget()

    def forget(self) -> None:
        """Start an empty memory of pieces; the added tokens are its first."""
        self.pieces = defaultdict()
        self.pieces.default_factory = self.pieces.__len__
        for text in self.added:
            self.pieces[("added", text)]
        self.tokens = np.array(list(self.added.values()), np.uint32)
        self.starts = np.arange(len(self.added))
        self.lengths = np.ones(len(self.added), np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or -1."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.rank_keys, keys), len(self.rank_keys) - 1)
        return np.where((self.rank_keys[at] == keys) & (left >= 0), self.rank_order[at], -1)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge a sequence in which negative symbols end words.  The place of a
        symbol that joined the one before it holds -2 afterwards."""
        symbols = np.append(symbols, symbols.dtype.type(-1))
        place = np.int32 if len(symbols) < 2**31 - 1 else np.int64
        following = np.arange(1, len(symbols) + 1, dtype=place)
        before = np.arange(-1, len(symbols) - 1, dtype=place)
        places: list[list[np.ndarray]] = [[] for _ in self.merges]

        def index(at: np.ndarray) -> None:
            """List the pair that begins at each place under its rank."""
            rank = self.ranks(symbols[at], symbols[following[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            for first, own in zip(rank[np.r_[0, cuts]] if len(rank) else (), np.split(at, cuts)):
                places[first].append(own)

        for first in range(0, len(symbols) - 1, INDEXED_SYMBOLS):
            index(np.arange(first, min(first + INDEXED_SYMBOLS, len(symbols) - 1), dtype=place))
        for rank, (left, right, merged) in enumerate(self.merges.tolist()):
            if not places[rank]:
                continue
            at = np.sort(np.concatenate(places[rank]))
            places[rank] = []
            at = at[(symbols[at] == left) & (symbols[following[at]] == right)
                    & np.r_[True, at[1:] != at[:-1]]]
            if left == right:   # in a run of one symbol every second place begins a pair
                fresh = np.r_[True, following[at[:-1]] != at[1:]] if len(at) else at > 0
                run = np.flatnonzero(fresh)
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            joined = following[at]
            symbols[at], symbols[joined] = merged, -2
            following[at] = following[joined]
            before[following[at]] = at
            previous = before[at]
            index(np.append(at, previous[(previous >= 0) & (symbols[previous] != merged)]))
        return symbols[:-1]

    def learn(self, first: int) -> None:
        """Merge the pieces from number ``first`` on and remember their tokens."""
        new = list(itertools.islice(self.pieces, first, None))
        if not new:
            return
        coded = []
        for start in range(0, len(new), CUT_PIECES):
            some = [" " + piece if isinstance(piece, str) else piece[1] for piece in new[start:start + CUT_PIECES]]
            words = WORD.findall(PIECE_END.join(some) + PIECE_END)
            coded.append(WORD_END.join([*words, ""]).encode("utf-8", "surrogateescape"))
        coded = np.frombuffer(b"".join(coded), np.uint8)
        symbols = self.merge(self.byte_id[coded])
        kept = symbols >= 0
        counts = np.diff(np.cumsum(kept)[coded == 0xFE], prepend=0)
        self.starts = np.append(self.starts, len(self.tokens) + np.cumsum(counts) - counts)
        self.lengths = np.append(self.lengths, counts)
        self.tokens = np.append(self.tokens, symbols[kept].astype(np.uint32))

    def cut(self, text: str) -> list:
        """Pieces whose words are those of ``text``: no word crosses a cut, as a
        word has a space at its start only.  The first piece is marked; the
        others follow a space, which they leave out."""
        if SPACE_RUN.search(text):
            return [("start", text)]
        pieces = text.split(" ")
        pieces[0] = ("start", pieces[0])
        return pieces

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        sizes = itertools.accumulate(map(len, texts))
        return [packed for _, some in itertools.groupby(
            zip(sizes, texts), lambda x: x[0] // LEARNED_CHARS)
            for packed in self.encode_together([text for _, text in some])]

    def encode_together(self, texts: list[str]) -> list[bytes]:
        if len(self.pieces) > REMEMBERED_PIECES:
            self.forget()
        known, coded = len(self.pieces), []
        for text in texts:
            parts = self.added_pattern.split(text) if self.added else [text]
            pieces = self.cut(parts[0])
            for mark, part in zip(parts[1::2], parts[2::2]):
                pieces += [("added", mark), *self.cut(part)]
            coded.append(np.fromiter(map(self.pieces.__getitem__, pieces), np.int32, len(pieces)))
        self.learn(known)
        out, first = [], 0
        while first < len(texts):
            last, size = first + 1, len(texts[first])
            while last < len(texts) and size < CHUNK_CHARS:
                size += len(texts[last])
                last += 1
            pieces = np.concatenate(coded[first:last])
            lengths = self.lengths[pieces]
            tokens = self.tokens[spans(self.starts[pieces], lengths)]
            ends = np.r_[0, np.cumsum(lengths)][np.cumsum([0, *map(len, coded[first:last])])]
            out += [tokens[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            first = last
        return out

    def decode(self, packed: bytes) -> str:
        ids = memoryview(packed).cast("I")
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_MERGERS: dict[int, PairMerger] = {}


def _merger(shared) -> PairMerger:
    """One merger for each tokenizer in a worker process."""
    key = shared.value[0]
    if key not in _MERGERS:
        _MERGERS.clear()
        _MERGERS[key] = PairMerger(shared.value[1])
    return _MERGERS[key]


def _shared_tokenizer(spark: SparkSession, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    return spark.sparkContext.broadcast((hash(text), text))


def encode(df: DataFrame, tokenizer_file: str, text: str = "text",
           into: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of column ``text`` added as ``into``.

    Null and empty texts have no tokens (an empty binary value).  Repeated rows
    are encoded alike.  A column already named ``into`` is replaced.  The
    tokenizer file is read where the job is submitted."""
    shared = _shared_tokenizer(df.sparkSession, tokenizer_file)

    @F.arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        merger = _merger(shared)
        return pa.array(merger.encode([x or "" for x in texts.to_pylist()]), pa.binary())

    return df.withColumn(into, token_ids(F.col(text)))


def decode(df: DataFrame, tokenizer_file: str, token_ids: str = "token_ids",
           into: str = "decoded") -> DataFrame:
    """``df`` with the text of the packed token ids added as ``into``; null ids
    give an empty text.  Bytes that are not UTF-8 become U+FFFD."""
    shared = _shared_tokenizer(df.sparkSession, tokenizer_file)

    @F.arrow_udf("string")
    def decoded(packed: pa.Array) -> pa.Array:
        merger = _merger(shared)
        return pa.array([merger.decode(x.as_py() or b"") for x in packed], pa.string())

    return df.withColumn(into, decoded(F.col(token_ids)))


def document_tokens(spark: SparkSession, source_dir: str,
                    tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document.

    The digests let a run be compared with another tokenizer without moving
    the ids.  ``tokenizer_file`` defaults to the byte-level vocabulary in the
    folder that the environment variable TOKENIZER_DIR names."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, path), path)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
