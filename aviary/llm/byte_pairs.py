"""Byte-pair encoding of whole texts into token ids, and back.

A text is cut at special tokens and then into words by the split pattern of
byte-level vocabularies. The words that a task has not met yet are encoded
together: their symbols lie in one flat array, and every round looks up the
ranks of all neighbouring pairs by binary search in the sorted pair keys and
merges, in each word, the pair of lowest rank. Most words take a few rounds.

Ids are kept as packed little-endian unsigned 32-bit integers, the usual form
of token shards.

Nulls: a null text is encoded as an empty one, to no ids; null ids are decoded
to an empty text. Ids that are not in the vocabulary are an error.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

#: How byte-level vocabularies split text into words; letters first, as most words are such.
WORDS = regex.compile(r""" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The same for texts that are all ASCII, which it splits in less time.
ASCII_WORDS = re.compile(r""" ?[A-Za-z]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+""")
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words that a task remembers before it starts anew.
MAX_KNOWN_WORDS = 300_000
PIECE_CHARS = 1_000_000
NO_RANK = np.iinfo(np.int64).max


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte: printable ones for themselves, the others from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def short_words() -> re.Pattern:
    """WORDS for texts without characters above U+FFFF, with the classes as plain sets, which takes less time."""
    def members(kind: str) -> str:
        codes = [c for c in range(0x10000) if unicodedata.category(chr(c))[0] == kind]
        starts = [c for c, before in zip(codes, [-2, *codes]) if c != before + 1]
        ends = [c for c, after in zip(codes, [*codes[1:], -2]) if c != after - 1]
        return "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in zip(starts, ends))

    letters, numbers = members("L"), members("N")
    return re.compile(
        rf" ?[{letters}]+|'(?:[stmd]|re|ve|ll)| ?[{numbers}]+| ?[^{SPACES}{letters}{numbers}]+"
        rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )


def split_words(text: str) -> list[str]:
    if text.isascii():
        return ASCII_WORDS.findall(text)
    if len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text):
        return short_words().findall(text)
    return WORDS.findall(text)


class Vocabulary:
    """Merges, tokens and special tokens of a byte-level vocabulary file, given as its JSON text."""

    def __init__(self, source: str):
        data = json.loads(source)
        model, splitter = data["model"], data["pre_tokenizer"]
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if data["normalizer"] or {k: splitter.get(k) for k in plain} != plain or model["type"] != "BPE":
            raise ValueError("only byte-level BPE vocabularies without a normalizer or prefix space are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in data["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings are not supported")
        numbers, alphabet = model["vocab"], byte_alphabet()
        self.tokens = {i: bytes(alphabet[c] for c in token) for token, i in numbers.items()}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens |= {i: token.encode() for token, i in self.special.items()}
        # All tokens in one array; numbers without a token have length -1.
        self.token_bytes = np.frombuffer(b"".join(self.tokens.values()), np.uint8)
        self.token_sizes = np.full(max(self.tokens) + 1, -1)
        self.token_starts = np.zeros(max(self.tokens) + 1, np.int64)
        sizes = np.fromiter(map(len, self.tokens.values()), np.int64, len(self.tokens))
        self.token_sizes[list(self.tokens)] = sizes
        self.token_starts[list(self.tokens)] = np.cumsum(sizes) - sizes
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in alphabet.items():
            self.byte_ids[byte] = numbers[char]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        keys = np.array([numbers[a] << 32 | numbers[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([numbers[a + b] for a, b in pairs], np.int64)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[place] == keys, self.pair_ranks[place], NO_RANK)

    def text_of(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, "<u4")
        sizes = self.token_sizes[ids]
        if (sizes < 0).any():
            raise ValueError("ids that are not in the vocabulary")
        shift = self.token_starts[ids] - np.cumsum(sizes) + sizes
        return self.token_bytes[np.arange(sizes.sum()) + np.repeat(shift, sizes)].tobytes().decode("utf-8", "replace")

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each (non-empty) word."""
        out = [b""] * len(words)
        if not words:
            return out
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        # Rank of each symbol with the next one; none across words.
        rank = np.full(len(symbols), NO_RANK)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(rank, first)
            sizes = np.diff(first, append=len(symbols))
            done = lowest == NO_RANK
            if done.any():
                left = np.repeat(~done, sizes)
                packed = symbols[~left].astype("<u4").tobytes()
                ends = 4 * np.cumsum(sizes[done])
                for word, start, end in zip(owner[first[done]].tolist(), (ends - 4 * sizes[done]).tolist(), ends.tolist()):
                    out[word] = packed[start:end]
                symbols, owner, rank = symbols[left], owner[left], rank[left]
                lowest, sizes = lowest[~done], sizes[~done]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a run of equal symbols the pairs overlap: every other one counts, from the left.
            run_start = np.diff(hits, prepend=-2) != 1
            in_run = np.arange(len(hits)) - np.maximum.accumulate(np.where(run_start, np.arange(len(hits)), 0))
            hits = hits[in_run % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            moved = np.cumsum(kept)[hits] - 1
            symbols, owner, rank = symbols[kept], owner[kept], rank[kept]
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            rank[changed] = NO_RANK
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        return out


class Encoder:
    """Encodes texts word by word and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # A special token stands as a tuple, so that no word equals it.
        self.special = {(token,): struct.pack("<I", number) for token, number in vocabulary.special.items()}
        self.known = dict(self.special)

    def words(self, text: str) -> list:
        if not any(token in text for token in self.vocabulary.special):
            return split_words(text)
        parts = self.vocabulary.cut.split(text)
        return [w for i, part in enumerate(parts) for w in ([(part,)] if i % 2 else split_words(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known = dict(self.special)
        texts_words = [self.words(text) for text in texts]
        new = list(set().union(*texts_words) - self.known.keys())
        self.known.update(zip(new, self.vocabulary.merge_words([word.encode() for word in new])))
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) for words in texts_words]


@lru_cache(maxsize=2)
def vocabulary_of(source: str) -> Vocabulary:
    return Vocabulary(source)


def batches_of(texts: pa.Array, size: int = PIECE_CHARS):
    """The texts of an Arrow array in lists of about ``size`` characters."""
    batch, chars = [], 0
    for value in texts:
        text = value.as_py() or ""
        batch.append(text)
        chars += len(text)
        if chars >= size:
            yield batch
            batch, chars = [], 0
    if batch:
        yield batch


def read_vocabulary(path: str) -> str:
    """Text of a vocabulary file, read on the driver, so that the tasks need no access to it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(source: str):
    """Column function: text to packed ids, for the vocabulary file text ``source``.

    Ids are handed on in small parts, and the words a task has met go with it:
    Python workers outlive their tasks, and idle ones would otherwise hold that
    memory through all later steps of a job.
    """

    @F.arrow_udf(BinaryType())
    def packed_ids(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary_of(source))
        for texts in parts:
            for batch in batches_of(texts):
                yield pa.array(encoder.encode(batch), pa.binary())

    return packed_ids


def decode(source: str):
    """Column function: packed ids to text; bytes that are no UTF-8 become U+FFFD."""

    @F.arrow_udf(StringType())
    def text_of(packed: pa.Array) -> pa.Array:
        text = vocabulary_of(source).text_of
        return pa.array([text(value.as_py() or b"") for value in packed], pa.string())

    return text_of
