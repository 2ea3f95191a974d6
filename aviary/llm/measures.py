"""Countable properties of whole texts, shared by the quality operators.

A word is a run of characters other than ASCII white space. All counts are
taken over the whole text; a null text counts as an empty one.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Name of each count, in the order in which ``measure_text`` returns them.
MEASURES = (
    "n_words",  # words
    "word_chars",  # code points in words
    "n_symbols",  # characters that mark broken markup or junk
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words inside three-word windows that occur twice or more
    "n_lines",  # lines with a word
    "n_distinct_words",
    "n_top_word",  # occurrences of the most frequent word
    "n_upper",  # A to Z
    "n_lower",  # a to z
    "n_exclaims",
)
MEASURES_TYPE = StructType([StructField(name, LongType()) for name in MEASURES])

WHITE_SPACE = b"\t\n\x0b\x0c\r "
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))


def count_of(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repeated_window_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = bytearray(len(words))
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered[start : start + 3] = b"\x01\x01\x01"
    return sum(covered)


def measure_text(text: bytes) -> tuple[int, ...]:
    """The counts of ``MEASURES`` for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    frequency = Counter(words)
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
        count_of(text, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        len(frequency),
        max(frequency.values(), default=0),
        count_of(text, UPPER),
        count_of(text, LOWER),
        text.count(b"!"),
    )


@F.arrow_udf(MEASURES_TYPE)
def text_measures(texts: pa.Array) -> pa.Array:
    """Column of ``MEASURES`` structs for a string column."""
    counted = [measure_text(text.as_py() or b"") for text in texts.cast(pa.binary())]
    columns = list(zip(*counted)) or [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASURES))
