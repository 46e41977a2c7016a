"""N-best subword segmentation of texts, and decoding of token ids back to text.

The forward pass computes the exact score of the best path to each lattice node. Using that score
as its heuristic, a backward A* search yields complete paths in score order without unnecessary
expansions (Nagata, 1994; Kudo, 2018).
"""

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, concat, reverse, size
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortspark.llm.batches import (
    apply_batched,
    decode_texts,
    to_list_array,
    offsets,
    concat_ranges,
    segment_sums,
)
from cohortspark.llm.lattice import ROOT, TRIE_TEXT_BYTES, Lattice
from cohortspark.llm.pieces import (
    IMPOSSIBLE_SCORE,
    NO_PIECE,
    SCORE_SCALE,
    UNKNOWN,
    Vocabulary,
)

EDITS_TYPE = "array<struct<start:int,end:int,ids:array<int>>>"
ALTERNATIVES_TYPE = f"array<struct<score:double,edits:{EDITS_TYPE}>>"
RESULT_TYPES = {
    "ids": "array<int>",
    "n_tokens": "bigint",
    "score": "double",
    "alternatives": ALTERNATIVES_TYPE,
}


def with_segmentations(
    docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4
) -> DataFrame:
    """Add the ``n_best`` most probable segmentations of each full text.

    ``ids``, ``n_tokens`` and ``score`` (a log-probability) describe the best segmentation. The
    others differ from it in only a few words, so ``alternatives`` stores each as a ``score`` and a
    list of ``edits``, best first. Use :func:`apply_edits` to reconstruct an alternative's ids. A
    text with fewer segmentations has fewer alternatives, and a null or empty text has no ids and
    a score of 0. Ties are broken deterministically, based only on the text.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    alternatives_type = to_arrow_type(DataType.fromDDL(ALTERNATIVES_TYPE))

    def segment_batch(texts: pa.Array) -> pa.StructArray:
        pretokens, bounds = vocabulary.pretokenize(texts)
        paths = _LatticePaths(Lattice.of(pretokens.dictionary, vocabulary), vocabulary)
        words = pretokens.indices.to_numpy()
        sizes = paths.sizes[words]
        n_tokens = segment_sums(sizes, bounds)
        scores = segment_sums(paths.scores[words], bounds)
        alternatives = [
            paths.alternatives(words[start:end], score, n_best - 1)
            for start, end, score in zip(bounds, bounds[1:], scores.tolist())
        ]
        ids = to_list_array(
            paths.ids[concat_ranges(paths.starts[words], sizes)], n_tokens
        )
        columns = [
            ids,
            n_tokens,
            scores / SCORE_SCALE,
            pa.array(alternatives, alternatives_type),
        ]
        return pa.StructArray.from_arrays(columns, list(RESULT_TYPES))

    result_type = ", ".join(map(" ".join, RESULT_TYPES.items()))
    result = apply_batched(segment_batch, "text", result_type, TRIE_TEXT_BYTES)
    return docs.withColumns({name: result[name] for name in RESULT_TYPES})


def apply_edits(ids: Column, edits: Column) -> Column:
    """Return an alternative's ids. Each edit replaces ``ids[start:end]`` of the best path."""

    def apply_edit(current: Column, edit: Column) -> Column:
        suffix = F.slice(current, edit["end"] + 1, size(current) - edit["end"])
        return concat(F.slice(current, 1, edit["start"]), edit["ids"], suffix)

    return aggregate(reverse(edits), ids, apply_edit)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string.

    Control ids, null ids and out-of-vocabulary ids are skipped, and byte pieces that are not
    valid UTF-8 become U+FFFD.
    """

    def decode_batch(sequences: pa.Array) -> list[str]:
        flat_ids = sequences.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.surfaces))
        )
        surfaces = vocabulary.surfaces.take(valid_ids).fill_null(b"")
        sizes = pc.list_value_length(sequences).fill_null(0).to_numpy()
        texts = pc.binary_join(
            to_list_array(surfaces, sizes), pa.scalar(b"", surfaces.type)
        )
        return [text.removeprefix(vocabulary.prefix) for text in decode_texts(texts)]

    return apply_batched(decode_batch, ids, "string")


class _LatticePaths:
    """Best and N-best paths through a lattice. A "word" is the index of a distinct pre-token."""

    def __init__(self, lattice: Lattice, vocabulary: Vocabulary) -> None:
        self.lattice = lattice
        self.vocabulary = vocabulary
        self.terminals = lattice.trie.terminals
        self.scores = lattice.forward[self.terminals]
        self.sizes = lattice.n_tokens[self.terminals]
        self.starts = offsets(self.sizes)
        self.ids = np.empty(self.starts[-1], np.int32)
        # A word's regret is the score gap between its best and second-best paths.
        self.regrets = np.full(len(self.terminals), -IMPOSSIBLE_SCORE)
        self._trace_best_paths()

    def alternatives(
        self, words: np.ndarray, best_score: int, count: int
    ) -> list[dict]:
        """Return the ``count`` next-best paths through a text, as edits to the best path.

        Resegmenting a word lowers the score by at least its regret, so the search only needs to
        vary the ``count`` words with the lowest regret. All other words keep their best path.
        """
        if not count or not len(words):
            return []
        candidate_positions = np.sort(
            np.argsort(self.regrets[words], kind="stable")[:count]
        )
        candidate_words = words[candidate_positions]
        token_starts = offsets(self.sizes[words])[candidate_positions].tolist()
        paths = self._search_backwards(candidate_words)
        _, best_path = next(paths)
        return [
            {
                "score": (best_score - loss) / SCORE_SCALE,
                "edits": [
                    {"start": start, "end": start + len(old_ids), "ids": new_ids}
                    for start, old_ids, new_ids in zip(token_starts, best_path, path)
                    if new_ids != old_ids
                ],
            }
            for loss, path in itertools.islice(paths, count)
        ]

    def _search_backwards(
        self, words: np.ndarray
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Run backward A* over a word sequence, yielding each path's loss and its ids per word.

        A hypothesis is a path suffix. Its priority is its own score plus the forward score of its
        start node, stored as a loss relative to the best complete path. Ties are broken in LIFO
        order, so one path is completed before another with the same score is started.
        """
        terminals = self.terminals[words].tolist()
        tiebreaker = itertools.count(0, -1)
        heap = [(0, next(tiebreaker), len(words), ROOT, None)]
        while heap:
            loss, _, word, node, suffix = heapq.heappop(heap)
            if node == ROOT and word == 0:
                path = [[] for _ in terminals]
                while suffix:
                    word, ids, suffix = suffix
                    path[word] += ids
                yield loss, path
                continue
            if node == ROOT:
                word, node = word - 1, terminals[word - 1]
            for cost, origin, ids in self._edges_into(node):
                heapq.heappush(
                    heap,
                    (loss + cost, next(tiebreaker), word, origin, (word, ids, suffix)),
                )

    def _edges_into(self, node: int) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the loss, origin and ids of each piece that ends at ``node``, shortest first."""
        forward_score = self.lattice.forward.item
        piece_score = self.vocabulary.scores.item
        pieces = self.lattice.pieces[:, node]
        origins = self.lattice.origins[:, node]
        for piece, origin in zip(pieces.tolist(), origins.tolist()):
            if piece != NO_PIECE:
                ids = self._byte_ids([node]).tolist() if piece == UNKNOWN else [piece]
                yield forward_score(node) - forward_score(origin) - piece_score(
                    piece
                ), origin, ids

    def _trace_best_paths(self) -> None:
        """Populate ``ids`` and ``regrets`` with a vectorized backtrace of all words to the root."""
        lattice = self.lattice
        runner_up_losses = self._runner_up_losses()
        words = np.arange(len(self.terminals))
        nodes = self.terminals
        while len(words):
            self.regrets[words] = np.minimum(
                self.regrets[words], runner_up_losses[nodes]
            )
            last_edges = (lattice.choices[nodes], nodes)
            pieces = lattice.pieces[last_edges]
            origins = lattice.origins[last_edges]
            positions = self.starts[words] + lattice.n_tokens[origins]
            self.ids[positions] = pieces
            if (unknown := pieces == UNKNOWN).any():
                n_bytes = (
                    lattice.n_tokens[nodes[unknown]]
                    - lattice.n_tokens[origins[unknown]]
                )
                self.ids[concat_ranges(positions[unknown], n_bytes)] = self._byte_ids(
                    nodes[unknown]
                )
            words = words[origins != ROOT]
            nodes = origins[origins != ROOT]

    def _runner_up_losses(self) -> np.ndarray:
        """Return the score gap between each node's best and second-best incoming edges."""
        lattice = self.lattice
        runner_up = np.full(len(lattice.forward), IMPOSSIBLE_SCORE)
        for row, (pieces, origins) in enumerate(zip(lattice.pieces, lattice.origins)):
            nodes = np.flatnonzero((pieces != NO_PIECE) & (lattice.choices != row))
            path_scores = (
                lattice.forward[origins[nodes]] + self.vocabulary.scores[pieces[nodes]]
            )
            runner_up[nodes] = np.maximum(runner_up[nodes], path_scores)
        return lattice.forward - runner_up

    def _byte_ids(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        utf8_bytes = "".join(
            map(chr, self.lattice.trie.characters[nodes].tolist())
        ).encode()
        return self.vocabulary.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
