"""Subword lattices for a batch of pre-tokens, merged on their common prefixes.

The best score of a prefix does not depend on the characters that follow it. The distinct pre-tokens
of a batch are therefore inserted into a trie, and the Viterbi forward pass visits each node once,
vectorised over all nodes at the same depth.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortspark.llm.batches import code_points, offsets, concat_ranges
from cohortspark.llm.pieces import NO_PIECE, UNKNOWN, Vocabulary

# Bytes of text per trie. A larger value shares more prefixes but uses more memory.
TRIE_TEXT_BYTES = 1 << 21

ROOT = 0

# The first code points that take two, three and four bytes in UTF-8.
UTF8_STEPS = (0x80, 0x800, 0x10000)


@dataclass(frozen=True)
class Trie:
    """An array-backed prefix trie, with nodes numbered in level order from the root."""

    parents: np.ndarray
    characters: np.ndarray
    # The first node at each depth, starting at depth 1, followed by the total node count.
    levels: list[int]
    # The terminal node of each input string.
    terminals: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Trie":
        """Build a trie from distinct, non-empty strings.

        Strings are inserted in sorted order. Each adds one node per character beyond its longest
        common prefix (LCP) with the previous string. Nodes are keyed by their depth and the index
        of the string that added them.
        """
        order = pc.sort_indices(strings).to_numpy()
        sorted_strings = strings.take(order)
        lengths = pc.utf8_length(sorted_strings).to_numpy()
        starts = offsets(lengths)[:-1]
        characters = code_points("".join(sorted_strings.to_numpy(zero_copy_only=False)))
        lcp = _shared_prefix_lengths(characters, starts, lengths)

        stride = max(len(strings), 1)
        string_ids = np.arange(len(strings))
        depths = concat_ranges(lcp + 1, lengths - lcp)
        keys = np.sort(
            np.append(depths * stride + np.repeat(string_ids, lengths - lcp), ROOT)
        )
        depths, source_ids = np.divmod(keys[1:], stride)
        terminals = np.empty_like(string_ids)
        terminals[order] = np.searchsorted(keys, lengths * stride + string_ids)
        return cls(
            np.maximum(np.searchsorted(keys, keys - stride, "right") - 1, ROOT).astype(
                np.int32
            ),
            np.append(0, characters[starts[source_ids] + depths - 1]),
            np.searchsorted(
                keys, np.arange(1, lengths.max(initial=0) + 2) * stride
            ).tolist(),
            terminals,
        )


@dataclass(frozen=True)
class Lattice:
    """The pieces that end at each trie node, and the best path from the root to each node.

    Row ``k`` of ``pieces`` holds the piece of ``k + 1`` characters that ends at each node, and row
    ``k`` of ``origins`` holds its start node. Ties are broken in favour of the longer last piece.
    """

    trie: Trie
    pieces: np.ndarray
    origins: np.ndarray
    # Per node: the best path's score, its backpointer (row of the last piece) and its token count.
    forward: np.ndarray
    choices: np.ndarray
    n_tokens: np.ndarray

    @classmethod
    def of(cls, pretokens: pa.Array, vocabulary: Vocabulary) -> "Lattice":
        """Build the lattice for distinct pre-tokens and run the Viterbi forward pass."""
        trie = Trie.of(pretokens)
        pieces, origins = _build_edges(trie, vocabulary)
        nodes = np.arange(len(trie.parents))
        forward, choices, n_tokens = np.zeros((3, len(nodes)), np.int64)
        extra_bytes = np.searchsorted(UTF8_STEPS, trie.characters, "right") * (
            pieces[0] == UNKNOWN
        )
        for depth, level in enumerate(
            map(slice, trie.levels, trie.levels[1:]), start=1
        ):
            path_scores = vocabulary.scores.take(pieces[:depth, level])
            path_scores += forward.take(origins[:depth, level])
            forward[level] = path_scores.max(axis=0)
            choices[level] = best_row = (
                len(path_scores) - 1 - path_scores[::-1].argmax(axis=0)
            )
            n_prev_tokens = n_tokens[origins[best_row, nodes[level]]]
            n_tokens[level] = n_prev_tokens + 1 + extra_bytes[level] * (best_row == 0)
        return cls(trie, pieces, origins, forward, choices, n_tokens)


def _shared_prefix_lengths(
    characters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the length of each sorted string's longest common prefix with the previous one."""
    positions = np.arange(len(characters))
    depths = positions - np.repeat(starts, lengths)
    prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
    is_match = (depths < prev_lengths) & (
        characters == characters[positions - prev_lengths]
    )
    mismatches = np.flatnonzero(~is_match)
    return mismatches[np.searchsorted(mismatches, starts)] - starts


def _build_edges(trie: Trie, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Build lattice edges by walking the piece trie from all nodes, one character per iteration."""
    states = np.zeros_like(trie.parents)
    pieces = []
    origins = [np.arange(len(states), dtype=np.int32)]
    while (states >= 0).any():
        states = states.take(trie.parents)
        states[ROOT] = -1
        active = np.flatnonzero(states >= 0)
        states[active] = vocabulary.step(states[active], trie.characters[active])
        pieces.append(vocabulary.completed.take(states))
        origins.append(trie.parents.take(origins[-1]))
    pieces[0][pieces[0] == NO_PIECE] = UNKNOWN
    return np.stack(pieces), np.stack(origins[1:])
