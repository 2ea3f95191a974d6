"""Words of a text in pieces of bounded size, so that a very long text needs no more memory than a short one.

A word is a run of ASCII letters and digits and of all non-ASCII characters,
with A to Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

from aviary.llm.decontaminate import WORD_BYTES

PIECE_BYTES = 1_000_000


def word_pieces(text: bytes | None, size: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, in lists of about ``size`` bytes; a null text has none."""
    plain, begin = (text or b"").translate(WORD_BYTES), 0
    while begin < len(plain):
        end = plain.find(b" ", begin + size) if begin + size < len(plain) else -1
        end = len(plain) if end < 0 else end
        yield plain[begin:end].split()
        begin = end
