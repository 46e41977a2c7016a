"""Per-line sketches of frequency-ordered word sets, used by the similarity join's filters."""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortspark.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    map_texts,
    offsets,
    packed,
    concat_ranges,
    segment_sums,
    slice_text_batches,
)
from cohortspark.llm.words import Words, splitmix64

# A line's location is its document key and line number. Locations sort from earliest to latest.
LOCATION_FIELDS = ("id", "version", "line")
LOCATION_TYPE = "struct<id:bigint,version:bigint,line:int>"

# Corpus word counts use a fixed-size hash table, which is broadcast as 4 MB. Hash collisions
# overestimate a word's frequency, but the join is exact under any token order.
COUNTER_BLOCKS, BLOCK_SIZE = 1 << 8, 1 << 14
N_COUNTERS = COUNTER_BLOCKS * BLOCK_SIZE

# A token packs a word's frequency level (log2 of count) above its hash, so rare words sort first.
LEVEL_BITS, HASH_BITS = 5, 52
TOKEN_BITS = LEVEL_BITS + HASH_BITS
LINES_PER_SORT = 1 << (63 - TOKEN_BITS)


def sketch_lines(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one sketch per line that contains at least one word.

    ``texts`` must have ``document`` and ``text`` columns. In the result, ``size`` is the number of
    distinct tokens and ``digest`` is a hash of the token set. ``prefix`` packs the rarest tokens:
    any two lines that meet ``threshold`` share a prefix token. Each token flips one of the 128 bits
    of ``parity_low`` and ``parity_high``.
    """
    levels = texts.sparkSession.sparkContext.broadcast(_frequency_levels(texts))
    schema = (
        f"place {LOCATION_TYPE}, digest binary, size int, parity_low bigint, parity_high bigint, "
        "prefix binary"
    )
    return map_texts(
        texts, lambda batch: _sketch_batch(batch, levels.value, threshold), schema
    )


def may_reach_count(tokens: np.ndarray, times: int) -> np.ndarray:
    """Return False where a token's word definitely has a corpus count below ``times``."""
    return tokens >> HASH_BITS >= times.bit_length() - 1


def _frequency_levels(texts: DataFrame) -> np.ndarray:
    """Return each counter's frequency level, summing the tasks' non-zero counts block by block."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(N_COUNTERS, np.int64)
        for batch in slice_text_batches(batches):
            np.add.at(counts, _counter_indices(Words.of(batch["text"]).hashes), 1)
        nonzero = np.flatnonzero(counts)
        blocks, sizes = np.unique(nonzero // BLOCK_SIZE, return_counts=True)
        slots = to_list_array(nonzero % BLOCK_SIZE, sizes)
        yield {
            "block": blocks,
            "slots": slots,
            "counts": to_list_array(counts[nonzero], sizes),
        }

    def sum_block(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BLOCK_SIZE, np.int64)
        for batch in batches:
            slots, counts = (
                batch[name].flatten().to_numpy() for name in ("slots", "counts")
            )
            np.add.at(totals, slots, counts)
        block_levels = (
            np.log2(totals.clip(1)).clip(0, (1 << LEVEL_BITS) - 1).astype(np.uint8)
        )
        yield pa.record_batch(
            {"block": [key[0].as_py()], "levels": [block_levels.tobytes()]}
        )

    schema = "block bigint, slots array<smallint>, counts array<bigint>"
    # A task's memory and output are bounded regardless of input size, so fewer tasks are cheaper.
    coalesced = texts.select("text").coalesce(
        2 * texts.sparkSession.sparkContext.defaultParallelism
    )
    blocks = map_batches(coalesced, count_words, schema).groupBy("block")
    levels = np.zeros((COUNTER_BLOCKS, BLOCK_SIZE), np.uint8)
    for block, level_bytes in blocks.applyInArrow(
        sum_block, "block bigint, levels binary"
    ).collect():
        levels[block] = np.frombuffer(level_bytes, np.uint8)
    return levels.ravel()


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes & (N_COUNTERS - 1)


def _sketch_batch(
    batch: pa.RecordBatch, levels: np.ndarray, threshold: Fraction
) -> Columns:
    words = Words.of(batch["text"])
    doc_indices, line_numbers, n_words = words.lines()
    tokens = levels.take(_counter_indices(words.hashes)).astype(np.int64) << HASH_BITS
    tokens |= words.hashes & ((1 << HASH_BITS) - 1)
    tokens, sizes = _sort_and_deduplicate_tokens(tokens, n_words)
    starts = offsets(sizes)[:-1]

    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_sizes = sizes - min_overlaps + 1
    bits = 1 << (tokens & 63)
    high_bits = bits * ((tokens >> 6) & 1)
    checksums = np.stack(
        [np.add.reduceat(values, starts) for values in (tokens, splitmix64(tokens))]
    )
    digest_buffers = [None, pa.py_buffer(checksums.T.tobytes())]
    location = [
        *batch["document"].take(doc_indices).flatten(),
        pa.array(line_numbers, pa.int32()),
    ]
    return {
        "place": pa.StructArray.from_arrays(location, LOCATION_FIELDS),
        "digest": pa.Array.from_buffers(pa.binary(16), len(sizes), digest_buffers),
        "size": sizes,
        "parity_low": np.bitwise_xor.reduceat(bits ^ high_bits, starts),
        "parity_high": np.bitwise_xor.reduceat(high_bits, starts),
        "prefix": packed(tokens[concat_ranges(starts, prefix_sizes)], prefix_sizes),
    }


def _sort_and_deduplicate_tokens(
    tokens: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each line's tokens.

    The unused high bits hold a line index, so that a single sort handles many lines.
    """
    bounds = offsets(sizes)
    sort_keys = tokens | np.repeat(
        np.arange(len(sizes)) % LINES_PER_SORT << TOKEN_BITS, sizes
    )
    for chunk in np.split(sort_keys, bounds[:-1:LINES_PER_SORT]):
        chunk.sort()
    is_first = np.diff(sort_keys, prepend=-1) != 0
    return sort_keys[is_first] & ((1 << TOKEN_BITS) - 1), segment_sums(is_first, bounds)
