"""Cutting texts into the pieces that byte-level BPE encodes one by one."""

from __future__ import annotations

import regex

from cinemetric.session import ship_by_value

ship_by_value(__name__)

# Contractions, letters, numbers, other characters, white space: the published
# split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Chunks remembered by a worker; about 200 bytes each.
MEMO_CHUNKS = 400_000


class UnsureCut(Exception):
    """The text has white space before a space: only the pattern can cut it."""


class ChunkMemo(dict):
    """What ``encode`` gives for each chunk of text between white space.

    The pattern always cuts between a character and the white space after it.
    So a text can be cut there first, and each distinct chunk needs the
    pattern and the merges only once.  ``encode`` takes the list of pieces
    the pattern makes of a chunk.
    """

    def __init__(self, encode, pattern: str = SPLIT_PATTERN):
        self.encode = encode
        self.find = regex.compile(pattern).findall

    def __missing__(self, chunk: str):
        if not chunk or chunk[-1].isspace():
            raise UnsureCut
        if len(self) >= MEMO_CHUNKS:
            self.clear()
        value = self[chunk] = self.encode(self.pieces_of(chunk))
        return value

    def pieces_of(self, chunk: str) -> list[str]:
        """The pieces the pattern makes of a chunk and the white space before it."""
        if chunk.isascii() and chunk.isalpha():  # most chunks: a space and letters are one piece
            return [" " + chunk]
        return self.find(chunk if chunk[0] == "\n" else " " + chunk)

    def values_of(self, text: str) -> list:
        """The values of the text's chunks, in order.

        The first value is that of a line feed followed by the first chunk.
        Raises ``UnsureCut`` where chunks and pattern could disagree.
        """
        if text[0].isspace():
            raise UnsureCut
        return list(map(self.__getitem__, chunks_of(text)))


def chunks_of(text: str) -> list[str]:
    """Chunks of a text; a chunk that follows a space comes without it."""
    return ("\n" + text.replace("\n", " \n")).split(" ")
