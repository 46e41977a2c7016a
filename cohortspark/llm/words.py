"""Tokenise a batch of texts into normalised words, as 64-bit hashes with their positions.

A word is a run of letters, marks and digits, compared in lower case. Kana and Chinese characters
are written without spaces, so each one is treated as a word.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortspark.llm.batches import decode_texts, offsets, concat_ranges, segment_sums

# UTF-8 lead bytes of U+3000 to U+9FFF.
UNSPACED_SCRIPT_LEAD_BYTES = range(0xE3, 0xEA)

# Words are hashed this many bytes at a time.
HASH_BLOCK_BYTES = 8


@dataclass(frozen=True)
class Words:
    """Word offsets and hashes for ``content``, a buffer of newline-terminated UTF-8 texts."""

    content: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise the texts and hash every word."""
        encoded_texts = [text.encode() for text in decode_texts(texts)]
        joined = b"\n".join([*encoded_texts, bytes(HASH_BLOCK_BYTES)])
        content = np.frombuffer(joined, np.uint8)
        ascii_table = _fold_characters("".join(map(chr, range(128)))).ljust(256)
        folded = np.frombuffer(bytearray(joined).translate(ascii_table), np.uint8)
        non_ascii = np.flatnonzero(content >= 0x80)
        folded[non_ascii] = np.frombuffer(
            _fold_characters(content[non_ascii].tobytes().decode()), np.uint8
        )

        in_word = folded != 0
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
        unspaced_starts = non_ascii[
            np.isin(content[non_ascii], UNSPACED_SCRIPT_LEAD_BYTES)
        ]
        continues_word[unspaced_starts] = continues_word[unspaced_starts + 3] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        text_starts = offsets([len(encoded) + 1 for encoded in encoded_texts])
        return cls(
            content, text_starts, starts, ends, _hash_spans(folded, starts, ends)
        )

    def text_bounds(self) -> np.ndarray:
        """Return the index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, line number within the text and word count of each line with words."""
        line_ends = np.flatnonzero(self.content == ord("\n"))
        n_words = np.diff(np.searchsorted(self.starts, line_ends), prepend=0)
        line_indices = np.flatnonzero(n_words)
        text_indices = (
            np.searchsorted(self.text_starts, line_ends[line_indices], "right") - 1
        )
        first_lines = np.searchsorted(line_ends, self.text_starts)
        return (
            text_indices,
            line_indices - first_lines[text_indices],
            n_words[line_indices],
        )

    def character_offsets(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``content`` to character offsets within their texts."""
        continuations = np.flatnonzero(self.content & 0xC0 == 0x80)
        base_offsets = self.text_starts[
            np.searchsorted(self.text_starts, byte_offsets, "right") - 1
        ]
        n_continuations = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, base_offsets)
        return byte_offsets - base_offsets - n_continuations


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively with SplitMix64 (Steele, Lea and Flood, 2014)."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def position_weights(count: int) -> np.ndarray:
    """Return a fixed odd multiplier per position, used to make a sum of hashes order-sensitive."""
    return splitmix64(splitmix64(np.arange(count))) | 1


def _fold_characters(characters: str) -> bytes:
    """Lowercase and zero out non-word characters, preserving each character's UTF-8 byte length."""

    def fold_char(char: str) -> str:
        n_bytes, lower = len(char.encode()), char.lower()
        if unicodedata.category(char)[0] not in "LMN":
            return "\0" * n_bytes
        return lower if len(lower.encode()) == n_bytes else char

    return characters.translate(
        {ord(char): fold_char(char) for char in set(characters)}
    ).encode()


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing a hash of each block and its distance from the span's end."""
    n_blocks = (ends - starts + HASH_BLOCK_BYTES - 1) // HASH_BLOCK_BYTES
    block_starts = np.repeat(starts, n_blocks) + HASH_BLOCK_BYTES * concat_ranges(
        0, n_blocks
    )
    remaining = np.repeat(ends, n_blocks) - block_starts
    blocks = np.ndarray(len(data) - HASH_BLOCK_BYTES + 1, "<i8", data, strides=1)[
        block_starts
    ]
    # Shift out the bytes past the end of the span.
    blocks <<= 8 * np.maximum(HASH_BLOCK_BYTES - remaining, 0)
    return segment_sums(
        splitmix64(blocks + remaining * position_weights(1)), offsets(n_blocks)
    )
