"""Token ids of many texts by the tokenizers library, each piece encoded once.

Texts repeat most of their words.  So they are first cut where byte-level
encoding surely begins a new word, whatever stands around.  The library encodes
each different piece once, and its ids are remembered and put together for the
texts.  Texts, pieces and ids stay in Arrow and numpy arrays, which take little
time and memory.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from care_density.llm.bpe import byte_characters

REMEMBERED_PIECES = 1_500_000
REMEMBERED_BYTES = 50_000_000

# What a byte tells about its character.  Beyond ASCII, and for control
# characters, it can be of any kind.
ANY, LETTER, DIGIT, SIGN, SPACE = range(5)
KIND = np.full(256, ANY, np.uint8)
KIND[33:127] = SIGN
KIND[[*range(65, 91), *range(97, 123)]] = LETTER
KIND[48:58] = DIGIT
KIND[[*range(9, 14), 32]] = SPACE

# White space beyond ASCII has one of these as its last byte but one.
BEFORE_LAST = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


# A piece that is one word.  The letters are those of Latin, Cyrillic and Han
# that every version of Unicode in use has.
ONE_WORD = (r"^ ?(?:[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{481}\x{48A}-\x{513}"
            r"\x{4E00}-\x{9FA5}]+|[0-9]+|[!-/:-@\[-`{-~]+)$")


def word_starts(content: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where a word surely begins in the bytes of texts that begin at ``firsts``,
    and the part before has the same words without what follows.

    A word is a run of letters, digits or other signs with at most one blank
    before it, a contraction such as ``'s``, or white space.  Of white space
    before a word, the last character stands alone or is the word's blank."""
    kind = KIND[content]
    space = kind == SPACE
    word = (kind != ANY) & ~space
    solid = word.copy()     # characters, by their last byte, that surely aren't white space
    solid[1:] |= (content[1:] >= 0x80) & ~BEFORE_LAST[content[:-1]]
    starts = np.zeros(len(content), bool)
    starts[1:] = solid[:-1] & space[1:]
    # Another kind of character; an apostrophe may belong to the letters behind it.
    starts[1:] |= word[:-1] & word[1:] & (kind[:-1] != kind[1:]) & (content[:-1] != ord("'"))
    # The word behind a single character of white space, or behind the last of several.
    starts[2:] |= (solid[:-2] | space[:-2]) & space[1:-1] & (content[1:-1] != ord(" ")) & word[2:]
    # That last character; at the end of a text, white space stays together.
    word[firsts] = False
    starts[1:-1] |= space[:-2] & space[1:-1] & word[2:]
    return starts


class TextEncoder:
    """Encodes texts as the tokenizer does without special tokens around them.
    Built from the text of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.largest_id = max(self.tokenizer.get_vocab().values())
        spec = json.loads(tokenizer_json)
        self.added = "|".join(re.escape(token["content"]) for token in spec["added_tokens"])
        words = spec["pre_tokenizer"] or {}
        self.byte_level = (spec["normalizer"] is None and words.get("type") == "ByteLevel"
                           and words.get("use_regex", True) and not words["add_prefix_space"])
        self.characters = {byte: char for char, byte in byte_characters().items()}
        self.forget()

    def forget(self) -> None:
        """Start an empty memory of pieces."""
        self.pieces = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    def whole(self, texts: pa.Array) -> np.ndarray:
        """Whether each text must be encoded as it is: an added token in it ends
        the words beside it, and other kinds of tokenizers have other words."""
        if self.byte_level and self.added:
            return pc.match_substring_regex(texts, self.added).to_numpy(zero_copy_only=False)
        return np.full(len(texts), not self.byte_level)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts, and the number of pieces up to each text's end."""
        lengths = pc.binary_length(texts).to_numpy()
        ends = np.cumsum(lengths)
        firsts = (ends - lengths)[lengths > 0]
        content = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
        starts = word_starts(content, firsts)
        for i in np.flatnonzero(self.whole(texts)):
            starts[ends[i] - lengths[i]:ends[i]] = False
        starts[firsts] = True
        places = np.append(np.flatnonzero(starts), len(content))
        pieces = pa.Array.from_buffers(pa.large_string(), len(places) - 1,
                                       [None, pa.py_buffer(places), pa.py_buffer(content)])
        return pieces, np.searchsorted(places, ends)

    def learn(self, pieces: pa.Array) -> None:
        """Encode new pieces and remember their ids."""
        one_word = pc.match_substring_regex(pieces, ONE_WORD).to_numpy(zero_copy_only=False)
        tokenize, encode, ids = self.tokenizer.model.tokenize, self.tokenizer.encode, []
        for piece, alone in zip(pieces.to_pylist(), (one_word & ~self.whole(pieces)).tolist()):
            if alone:   # nothing to cut, so the model can take it directly
                word = piece.encode().decode("latin-1").translate(self.characters)
                ids.append([token.id for token in tokenize(word)])
            else:
                ids.append(encode(piece, add_special_tokens=False).ids)
        self.pieces = pa.concat_arrays([self.pieces, pieces])
        self.ids = pa.concat_arrays([self.ids, pa.array(ids, self.ids.type)])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The list of token ids of each text."""
        if len(self.pieces) > REMEMBERED_PIECES or self.pieces.nbytes > REMEMBERED_BYTES:
            self.forget()
        pieces, ends = self.cut(texts.cast(pa.large_string()))
        pieces = pieces.dictionary_encode()
        known = pc.index_in(pieces.dictionary, value_set=self.pieces)
        numbers = known.fill_null(-1).to_numpy().astype(np.int64)
        numbers[numbers < 0] = len(self.pieces) + np.arange(known.null_count)
        self.learn(pieces.dictionary.filter(known.is_null()))
        ids = self.ids.take(pa.array(numbers)).take(pieces.indices)
        return pa.LargeListArray.from_arrays(ids.offsets.to_numpy()[np.append(0, ends)], ids.values)
