"""Inverted index and candidate pair generation for lines that share a prefix token.

A posting holds a line's location, size and parity bits, and a token's ``position`` in that line's
sorted tokens. Its ``group`` key is the token, plus a salt (``slice``) if the token is a hot key.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, desc

from cohortspark.llm.batches import (
    Columns,
    coalesce_batches,
    map_batches,
    map_groups,
    offsets,
    packed,
    unpack_arrays,
)
from cohortspark.llm.line_sketches import LOCATION_FIELDS, TOKEN_BITS, may_reach_count
from cohortspark.llm.words import splitmix64
from cohortspark.operators.joins import MAX_HOT_KEYS

POSTING_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("group", "id", "version", "parity_low", "parity_high")
    ]
    + [(name, np.int32) for name in ("line", "size", "position", "slice")]
)
LINE_FILTER_FIELDS = ("size", "parity_low", "parity_high")
UNSALTED = -1

# Bytes of lines to index per batch, large enough that each bucket gets many postings at once.
POSTING_BATCH_BYTES = 1 << 22

INITIAL_BLOCK_SIZE = 32
PAIRS_PER_STEP = 1 << 15

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def find_hot_tokens(lines: DataFrame, slice_size: int) -> dict[int, int]:
    """Return the salt count for each of the hottest tokens with over ``slice_size`` postings."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, POSTING_BATCH_BYTES):
            tokens, _ = unpack_arrays(batch["prefix"], np.int64)
            frequent, counts = np.unique(
                tokens[may_reach_count(tokens, slice_size)], return_counts=True
            )
            yield {"token": frequent, "n": counts}

    partial_counts = map_batches(
        lines.select("prefix"), count_tokens, "token bigint, n bigint"
    )
    n_salts = partial_counts.groupBy("token").agg(
        ceil(F.sum("n") / slice_size).alias("slices")
    )
    return dict(
        n_salts.filter("slices > 1").orderBy(desc("slices"), "token").take(MAX_HOT_KEYS)
    )


def build_postings(
    lines: DataFrame,
    hot_tokens: Mapping[int, int],
    n_buckets: int,
    pass_id: int,
    n_passes: int,
) -> DataFrame:
    """Build a posting for each of a line's prefix tokens that is assigned to pass ``pass_id``.

    Groups are hashed into buckets, and a batch's postings for one ``bucket`` are ``packed`` into
    one row. Words that occur only once cannot produce a pair and are skipped.
    """
    # Append a sentinel greater than any token, so that searchsorted always returns a valid index.
    hot_keys, n_salts = map(
        np.array, zip(*sorted(hot_tokens.items()), (1 << TOKEN_BITS, 1))
    )

    def pack_postings(batch: pa.RecordBatch) -> Columns:
        line_records = np.empty(batch.num_rows, POSTING_DTYPE)
        for name in (*LOCATION_FIELDS, *LINE_FILTER_FIELDS):
            line_records[name] = batch[name].to_numpy()
        tokens, sizes = unpack_arrays(batch["prefix"], np.int64)
        selected = np.flatnonzero(
            may_reach_count(tokens, times=2) & (tokens % n_passes == pass_id)
        )
        tokens = tokens[selected]
        row_ids = np.repeat(np.arange(batch.num_rows), sizes)[selected]

        line_hashes = splitmix64(
            splitmix64(line_records["id"] ^ line_records["version"])
            + line_records["line"]
        )
        hot_indices = np.searchsorted(hot_keys, tokens)
        salts = np.where(
            hot_keys[hot_indices] == tokens,
            line_hashes[row_ids] % n_salts[hot_indices],
            UNSALTED,
        )
        groups = tokens + salts.clip(0)
        buckets = (splitmix64(groups) % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        postings = line_records.take(row_ids[order])
        postings["group"], postings["slice"] = groups[order], salts[order]
        postings["position"] = (selected - offsets(sizes)[row_ids])[order]
        counts = np.bincount(buckets)
        return {
            "bucket": np.flatnonzero(counts),
            "packed": packed(postings, counts[counts > 0]),
        }

    return map_batches(
        lines.select("place.*", *LINE_FILTER_FIELDS, "prefix"),
        lambda batches: map(
            pack_postings, coalesce_batches(batches, POSTING_BATCH_BYTES)
        ),
        "bucket bigint, packed binary",
    )


def map_postings(
    packed_postings: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Shuffle the output of :func:`build_postings` and run ``func`` on batches of whole groups."""

    def unpack_and_apply(batch: pa.RecordBatch) -> Columns:
        postings, _ = unpack_arrays(batch["packed"], POSTING_DTYPE)
        return func(
            pa.record_batch(
                {name: postings[name].copy() for name in POSTING_DTYPE.names}
            )
        )

    return map_groups(packed_postings, "bucket", unpack_and_apply, schema)


class _SortedPostings:
    """Base class for postings sorted so that each one's candidates form a contiguous range."""

    def __init__(self, rows: pa.RecordBatch, threshold: Fraction) -> None:
        self.rows = rows
        self.sizes = self.column("size").astype(np.int64)
        self.parities = [
            self.column(f"parity_{half}").view(np.uint64) for half in ("low", "high")
        ]
        self.threshold = threshold
        # Jaccard similarity t requires an overlap of t / (1 + t) times the sum of both sizes. If
        # the group's token is the first that two lines share, only it and later tokens can overlap.
        numerator, denominator = threshold.as_integer_ratio()
        max_size_sum = (
            (self.sizes - self.column("position"))
            * (numerator + denominator)
            // numerator
        )
        self.largest_partners = max_size_sum - self.sizes
        max_hamming = (
            max_size_sum * (denominator - numerator) // (denominator + numerator)
        )
        self.most_differing_bits = max_hamming.clip(0, 128).astype(np.uint8)

    def column(self, name: str) -> np.ndarray:
        """Return a column as a NumPy array, in sorted row order."""
        return self.rows[name].to_numpy(zero_copy_only=False)

    def places(self, indices: np.ndarray) -> pa.StructArray:
        """Return the line locations of the postings at ``indices``."""
        return self.rows.select(LOCATION_FIELDS).to_struct_array().take(indices)

    def _scan(
        self,
        probes: np.ndarray,
        entries: np.ndarray,
        bounds: tuple[np.ndarray, np.ndarray],
        limit: int,
        predicate: PairPredicate | None,
    ) -> Iterator[np.ndarray]:
        """Scan each probe's range of entries in doubling blocks until it has ``limit`` matches.

        Stopping early avoids an all-pairs comparison within large groups of similar lines.
        """
        cursors, n_left = bounds[0], bounds[1] - bounds[0]
        n_found = np.zeros(len(self.sizes), np.int64)
        block_size = INITIAL_BLOCK_SIZE
        while (is_active := (n_left > 0) & (n_found[probes] < limit)).any():
            probes = probes[is_active]
            cursors = cursors[is_active]
            n_left = n_left[is_active]
            for pairs in self._roughly_alike(
                probes, entries, cursors, np.minimum(n_left, block_size)
            ):
                matches = self._filtered(*pairs)
                matches = (
                    matches if predicate is None else matches[:, predicate(*matches)]
                )
                np.add.at(n_found, matches[0], 1)
                yield matches
            cursors = cursors + block_size
            n_left = n_left - block_size
            block_size = 2 * block_size

    def _roughly_alike(
        self,
        probes: np.ndarray,
        entries: np.ndarray,
        cursors: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs that pass the bitmap filter, assuming the largest allowed entry size.

        Ranges of similar length are compared as one matrix, so only passing pairs are enumerated.
        """
        exponents = np.frexp(counts - 1)[1]
        padding = np.zeros(1 << int(exponents.max()), np.uint64)
        padded = (np.concatenate([bits[entries], padding]) for bits in self.parities)
        windows = [sliding_window_view(bits, len(padding)) for bits in padded]
        for exponent in np.flatnonzero(np.bincount(exponents)).tolist():
            rows, width = np.flatnonzero(exponents == exponent), 1 << exponent
            chunk_size = max(PAIRS_PER_STEP // width, 1)
            for chunk in np.split(rows, range(chunk_size, len(rows), chunk_size)):
                chunk_probes, starts = probes[chunk], cursors[chunk]
                low, high = (
                    np.bitwise_count(
                        entry_bits[starts, :width] ^ bits[chunk_probes, None]
                    )
                    for entry_bits, bits in zip(windows, self.parities)
                )
                passing = np.flatnonzero(
                    low + high <= self.most_differing_bits[chunk_probes, None]
                )
                row, offset = np.divmod(passing, width)
                if (in_range := offset < counts[chunk[row]]).any():
                    yield chunk_probes[row[in_range]], entries[
                        (starts[row] + offset)[in_range]
                    ]

    def _filtered(self, probes: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Return the pairs that pass the length, positional and bitmap filters.

        The bound on a candidate's size acts as the length filter at position 0, and as the
        positional filter at later positions (Xiao et al., 2008). The Hamming distance between two
        sets' parity bits is a lower bound on their symmetric difference (Sandes, Teodoro and
        Melo, 2020).
        """
        size_compatible = np.flatnonzero(
            (self.sizes[entries] <= self.largest_partners[probes])
            & (self.sizes[probes] <= self.largest_partners[entries])
        )
        probes, entries = probes[size_compatible], entries[size_compatible]
        hamming = sum(
            np.bitwise_count(bits[probes] ^ bits[entries]).astype(np.int64)
            for bits in self.parities
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        size_sum = self.sizes[probes] + self.sizes[entries]
        passes_bitmap = hamming * (denominator + numerator) <= size_sum * (
            denominator - numerator
        )
        return np.stack([probes[passes_bitmap], entries[passes_bitmap]])


class PostingsBySize(_SortedPostings):
    """A batch of postings sorted by ``group`` and size, for finding those with any candidate.

    Pairs with incompatible sizes, which are the majority, are never compared.
    """

    def __init__(self, batch: pa.RecordBatch, threshold: Fraction) -> None:
        groups = batch["group"].dictionary_encode().indices.to_numpy().astype(np.int64)
        keys = groups << 32 | batch["size"].to_numpy()
        order = np.argsort(keys)
        super().__init__(batch.take(order), threshold)
        self.keys = keys[order]
        min_sizes = -(-self.sizes * threshold.numerator // threshold.denominator)
        self.lowest_keys = self.keys - self.sizes + min_sizes
        self.highest_keys = (
            self.keys - self.sizes + self.largest_partners.clip(0, 1 << 31)
        )

    def paired(self) -> np.ndarray:
        """Return the postings that pass the filters with any other posting, earlier or later."""
        all_rows = np.arange(len(self.keys))
        probes = np.flatnonzero(self.highest_keys >= self.keys)
        ends = np.searchsorted(self.keys, self.highest_keys[probes], "right")
        smaller_sides = self._successful(probes, all_rows, (probes + 1, ends), None)
        return self.with_partner(all_rows, smaller_sides)

    def with_partner(
        self,
        probes: np.ndarray,
        entries: np.ndarray,
        predicate: PairPredicate | None = None,
    ) -> np.ndarray:
        """Return the probes that pass the filters and ``predicate`` with at least one entry."""
        keys = self.keys[entries]
        starts = np.searchsorted(keys, self.lowest_keys[probes])
        ends = np.searchsorted(keys, self.highest_keys[probes], "right")
        return self._successful(probes, entries, (starts, ends), predicate)

    def is_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``left`` posting is from an earlier line than its ``right`` one."""
        before = np.zeros(len(left), bool)
        for values in map(self.column, reversed(LOCATION_FIELDS)):
            before = np.where(
                values[left] == values[right], before, values[left] < values[right]
            )
        return before

    def is_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``left`` posting is from a later line than its ``right`` one."""
        return self.is_before(right, left)

    def _successful(
        self,
        probes: np.ndarray,
        entries: np.ndarray,
        bounds: tuple[np.ndarray, np.ndarray],
        predicate: PairPredicate | None,
    ) -> np.ndarray:
        has_candidate = np.zeros(len(self.keys), bool)
        for matched_probes, _ in self._scan(probes, entries, bounds, 1, predicate):
            has_candidate[matched_probes] = True
        return np.flatnonzero(has_candidate)


class Postings(_SortedPostings):
    """A batch of postings sorted by ``group`` and then by line location, earliest first."""

    def __init__(self, batch: pa.RecordBatch, threshold: Fraction) -> None:
        sort_keys = [(key, "ascending") for key in ("group", *LOCATION_FIELDS)]
        super().__init__(batch.sort_by(sort_keys), threshold)

    def first_partners(
        self,
        probes: np.ndarray,
        entries: np.ndarray,
        limit: int,
        predicate: PairPredicate | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each probe with up to ``limit`` earlier entries that pass the filters.

        Pairs must also satisfy ``predicate``, if given. A probe gets fewer entries only if no more
        qualify. A posting late in its line's prefix can only match smaller lines, so two such
        postings are never compared. This applies to most postings of frequent tokens.
        """
        needs_smaller = self.largest_partners < self.sizes
        pair_chunks = [
            np.zeros((2, 0), np.int64),
            *self._scan_earlier(
                probes, entries[~needs_smaller[entries]], limit, predicate
            ),
            *self._scan_earlier(
                probes[~needs_smaller[probes]],
                entries[needs_smaller[entries]],
                limit,
                predicate,
            ),
        ]
        pairs = np.concatenate(pair_chunks, axis=1)
        later, earlier = pairs[:, np.lexsort(pairs[::-1])]
        within_limit = np.arange(len(later)) - np.searchsorted(later, later) < limit
        return later[within_limit], earlier[within_limit]

    def _scan_earlier(
        self,
        probes: np.ndarray,
        entries: np.ndarray,
        limit: int,
        predicate: PairPredicate | None,
    ) -> Iterator[np.ndarray]:
        groups = self.column("group")
        bounds = np.searchsorted(groups[entries], groups[probes]), np.searchsorted(
            entries, probes
        )
        return self._scan(probes, entries, bounds, limit, predicate)
