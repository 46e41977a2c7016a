"""Detect benchmark contamination in training documents using spaced seeds.

A passage that was copied with a few words changed shares no long exact match with its source. A
spaced seed (Ma, Tromp and Li, 2002) hashes only the words at the 1 positions of a fixed mask, and
a family of masks can be chosen so that at least one always avoids the substituted words.
"""

import functools
import itertools
import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from cohortspark.llm.batches import Columns, to_list_array, map_texts
from cohortspark.llm.documents import DOCUMENT_TYPE, document_key, with_findings
from cohortspark.llm.words import Words, position_weights
from cohortspark.operators.joins import Lookup
from cohortspark.operators.rows import with_pushdown_barrier
from cohortspark.scratch import written

OVERLAPS_TYPE = "array<struct<start:int,end:int,item_id:bigint>>"

# Maximum number of 64-bit cells (16 MB) in the Bloom filter of benchmark seeds. A more saturated
# filter passes more false positives to the join but does not affect the result.
MAX_FILTER_CELLS = 1 << 21
FILTER_BIT_SHIFTS = (46, 52, 58)


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Masks that detect every ``window`` of aligned words with up to ``substitutions`` mismatches.

    Raises ``ValueError`` if the masks could miss such a window.
    """

    masks: tuple[str, ...] = (
        "1110111",
        "111001011",
        "1100100111",
        "110100001011",
        "1110000000111",
    )
    window: int = 16
    substitutions: int = 4

    def __post_init__(self) -> None:
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError(
                "A mask must begin and end with 1, and fit into the window"
            )
        if self.context >= 63:
            raise ValueError(
                "The words around a hit must fit into the bits of one integer"
            )
        shifted_masks = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(positions.isdisjoint(mismatches) for positions in shifted_masks):
                raise ValueError(f"No mask avoids substitutions at {mismatches}")

    @property
    def shortest(self) -> int:
        """The minimum number of words a text needs to produce a seed."""
        return min(map(len, self.masks))

    @property
    def context(self) -> int:
        """The number of words needed to cover every window that contains a seed."""
        return 2 * self.window - self.shortest


def with_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Add ``contaminated``, ``item_ids`` and ``overlaps`` (start, end, item_id) to each document.

    ``benchmark`` has an integer ``item_id`` and a ``text`` column. By default a document overlaps
    an item if, aligned at some offset, at least 12 of 16 consecutive words match. Case and
    punctuation are ignored. An item of 7 to 11 words must match exactly; a shorter, empty or null
    item is indistinguishable from ordinary language and never matches. Overlapping windows are
    merged into one span per item. Duplicate items count once, and an item without an id is
    reported with a null id.
    """
    seeds = Lookup.of(
        _item_seeds(benchmark, family), row_bytes=8 * (family.context + 3)
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds.rows)
    )
    texts = docs.select(document_key().alias("owner"), "text")
    sites = map_texts(
        texts,
        lambda batch: _seed_sites(batch, family, bloom_filter.value),
        _seed_site_schema(DOCUMENT_TYPE),
    )
    # Materialize above the broadcast limit: the join then reads its input twice to find hot keys.
    probes = (sites if seeds.is_small else written(sites)).withColumn(
        "seed", explode("seeds")
    )
    hits = seeds.attach(probes.drop("seeds"), "seed").filter(isnotnull("item_words"))
    spans = _merge_overlapping_spans(_verified(hits, family))
    findings = spans.groupBy("document").agg(
        sort_array(collect_list("span")).alias("overlaps")
    )

    overlaps = coalesce("overlaps", array().cast(OVERLAPS_TYPE))
    result_cols = {
        "contaminated": isnotnull("overlaps"),
        "item_ids": sort_array(array_distinct(overlaps["item_id"])),
        "overlaps": overlaps,
    }
    return with_findings(
        docs, Lookup.of(findings, 16 + 16 * size("overlaps")), result_cols
    )


def _seed_site_schema(owner_type: str) -> str:
    return (
        f"owner {owner_type}, n_words int, seeds array<bigint>, "
        "words array<bigint>, starts array<int>, ends array<int>"
    )


def _item_seeds(benchmark: DataFrame, family: SeedFamily) -> DataFrame:
    """Return each item's seeds with their context words and the required matches per window."""
    items = benchmark.select(col("item_id").cast("bigint").alias("owner"), "text")
    sites = map_texts(
        items, lambda batch: _seed_sites(batch, family), _seed_site_schema("bigint")
    )
    return sites.select(
        explode("seeds").alias("seed"),
        col("owner").alias("item_id"),
        least("n_words", lit(family.window - family.substitutions)).alias("needed"),
        col("words").alias("item_words"),
    ).distinct()


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's low bits pick a cell, its high bits set three bits."""
    n_cells = min(8 << seeds.count().bit_length(), MAX_FILTER_CELLS)
    bits = " | ".join(
        f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in FILTER_BIT_SHIFTS
    )
    cell = col("seed").bitwiseAND(n_cells - 1).alias("cell")
    nonzero_cells = seeds.groupBy(cell).agg(bit_or(expr(bits)).alias("bits")).toArrow()
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter may contain."""
    cells = bloom_filter.take(seeds & (len(bloom_filter) - 1))
    indices = np.flatnonzero(cells != 0)
    for shift in FILTER_BIT_SHIFTS:
        indices = indices[(cells[indices] >> ((seeds[indices] >> shift) & 63)) & 1 == 1]
    return indices


def _seed_sites(
    batch: pa.RecordBatch, family: SeedFamily, bloom_filter: np.ndarray | None = None
) -> Columns:
    """Return one row, with context words, per word that starts a seed passing the filter."""
    words = Words.of(batch["text"])
    n_words = np.diff(words.text_bounds())
    row_indices = np.repeat(np.arange(batch.num_rows), n_words)
    # Pad each text with one window of empty slots so seeds and contexts never cross into another.
    slots = np.arange(len(row_indices)) + family.window * (row_indices + 1)
    n_slots = len(row_indices) + family.window * batch.num_rows

    def pad(values: np.ndarray) -> np.ndarray:
        padded = np.zeros(n_slots + family.window, values.dtype)
        padded[slots] = values
        return padded

    hashes = pad(words.hashes)
    weights = position_weights(max(map(len, family.masks)))
    terms = [hashes[pos : pos + n_slots] * weight for pos, weight in enumerate(weights)]
    seed_starts, seeds = [], []
    for mask in family.masks:
        seed = functools.reduce(
            operator.add, (terms[pos] for pos in _mask_positions(mask))
        )
        starts = (
            np.arange(n_slots)
            if bloom_filter is None
            else _probe_bloom_filter(seed, bloom_filter)
        )
        starts = starts[(hashes[starts] != 0) & (hashes[starts + len(mask) - 1] != 0)]
        seed_starts.append(starts)
        seeds.append(seed[starts])

    sites, n_seeds = np.unique(np.concatenate(seed_starts), return_counts=True)
    context_slots = (
        sites[:, None] + np.arange(family.window - family.context, family.window)
    ).ravel()
    context_sizes = np.full(len(sites), family.context)
    site_rows = pad(row_indices)[sites]
    return {
        "owner": batch["owner"].take(site_rows),
        "n_words": n_words[site_rows],
        "seeds": to_list_array(
            np.concatenate(seeds)[np.argsort(np.concatenate(seed_starts))], n_seeds
        ),
        "words": to_list_array(
            pa.array(hashes[context_slots], mask=hashes[context_slots] == 0),
            context_sizes,
        ),
        "starts": to_list_array(
            words.character_offsets(pad(words.starts)[context_slots]), context_sizes
        ),
        "ends": to_list_array(
            words.character_offsets(pad(words.ends)[context_slots]), context_sizes
        ),
    }


def _verified(hits: DataFrame, family: SeedFamily) -> DataFrame:
    """Return the span, from first to last matching word, of hits with enough matches in a window.

    Bit ``i`` of ``equal`` is set if the document and the item match at word ``i`` of the context.
    """
    equal_sql = " | ".join(
        f"if(words[{pos}] = item_words[{pos}], {1 << pos}L, 0L)"
        for pos in range(family.context)
    )
    shifts = range(family.context - family.window + 1)
    windows = [f"equal & {(1 << family.window) - 1 << shift}L" for shift in shifts]
    matched_sql = " | ".join(
        f"if(bit_count({bits}) >= needed, {bits}, 0L)" for bits in windows
    )
    compared = with_pushdown_barrier(
        with_pushdown_barrier(hits, equal=expr(equal_sql)), matched=expr(matched_sql)
    )
    return compared.filter("matched <> 0").selectExpr(
        "owner AS document",
        "item_id",
        "starts[length(bin(matched & -matched)) - 1] AS start",
        "ends[length(bin(matched)) - 1] AS end",
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each run of overlapping spans into one ``span``, per document and item."""
    window_spec = Window.partitionBy("document", "item_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"), "item_id")
    return (
        spans.distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("document", "item_id", "run")
        .agg(span.alias("span"))
    )
