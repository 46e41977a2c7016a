"""Near-duplicate line removal using an exact set-similarity join.

1. Count words across the corpus and convert each line to a token set, ordered rarest first.
2. Deduplicate identical sets with an aggregation; only the earliest line of each enters the join.
3. Build an inverted index on each line's prefix tokens. Postings are narrow and contain no text.
4. For each posting, verify the first few earlier candidates that pass the filters on the full sets.
5. Compare each line that is still unmatched with all of its remaining candidates.

A line needs only one match, so clusters of thousands of variants never expand into all pairs.
The shuffles in steps 3 to 5 run in multiple passes, each freeing its disk space for the next.
"""

import functools
import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from cohortspark.llm.batches import Columns, apply_batched, to_list_array, map_groups
from cohortspark.llm.documents import (
    document_key,
    doc_id_from_key,
    split_by_findings,
    split_by_key,
    with_findings,
    remove_units,
)
from cohortspark.llm.line_filters import (
    LINE_FILTER_FIELDS,
    POSTING_DTYPE,
    UNSALTED,
    Postings,
    PostingsBySize,
    find_hot_tokens,
    map_postings,
    build_postings,
)
from cohortspark.llm.line_sketches import LOCATION_TYPE, sketch_lines
from cohortspark.llm.words import Words
from cohortspark.operators.joins import (
    Lookup,
    explode_salts,
    assign_salt,
    salted_left_join,
)
from cohortspark.operators.rows import min_row_per_key, union_by_name
from cohortspark.scratch import written

# Target number of postings per salted slice when postings carry their full word sets.
POSTINGS_PER_SLICE = 2_000

# Target bucket size and minimum bucket count for shuffling narrow postings.
# A token with more postings than fit in one bucket is salted into slices.
POSTINGS_PER_BUCKET, MIN_BUCKETS = 50_000, 1024

# Number of passes for the postings shuffle, or fewer if the postings fit in fewer passes of
# MIN_PASS_BYTES. Later shuffles use the same per-pass size limit.
POSTING_PASSES, MIN_PASS_BYTES = 2, 128 << 20

# Starting a Python task costs more than indexing one file's lines, so coalesce the input to at
# most this many postings per task.
POSTINGS_PER_TASK = 4_000_000

WORD_BYTES = 8

# Candidates per posting to verify first. The final, exhaustive step covers the rest.
INITIAL_CANDIDATES = 2

REMOVED_TYPE = (
    "array<struct<line:int,match_doc_id:bigint,match_line:int,jaccard:double>>"
)

_FILTER_FIELDS = (*LINE_FILTER_FIELDS, "position")
_POSTING_SCHEMA = (
    f"token bigint, place {LOCATION_TYPE}, size int, parity_low bigint, parity_high bigint, "
    "position int"
)


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, min_words: int = 1
) -> DataFrame:
    """Remove from ``text`` every line that is a near-duplicate of an earlier line.

    Two lines are near-duplicates if their sets of normalised words have a Jaccard similarity of at
    least ``threshold``. The earlier line may be in the same document, and may itself be removed.
    Lines with fewer than ``min_words`` distinct words are ignored, so blank lines are always kept.
    A text whose lines are all removed becomes empty, and a null text stays null.

    Adds ``n_removed`` and ``removed``. The latter lists each removed line's zero-based number, the
    document id and line number of one earlier match, and their ``jaccard`` similarity.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(document_key(), "text")
    lines = written(sketch_lines(texts, ratio)).filter(col("size") >= min_words)
    exact_matches, distinct_sets = _split_exact_duplicates(lines)
    (n_postings,) = lines.agg(F.sum(col("size") * (1 - threshold) + 1)).first()
    matches = union_by_name(
        [
            exact_matches,
            _SimilarityJoin(
                texts, distinct_sets, ratio, int(n_postings or 0)
            ).matches(),
        ]
    )
    removed_line = struct(
        "place.line",
        doc_id_from_key(col("partner")).alias("match_doc_id"),
        col("partner.line").alias("match_line"),
        "jaccard",
    )
    removed_by_doc = matches.groupBy(_document_key_from_location("place")).agg(
        sort_array(collect_set(removed_line)).alias("removed")
    )

    text = col("row.text")
    removed = coalesce("removed", array().cast(REMOVED_TYPE))
    deduplicated_text = remove_units(split(text, "\n"), removed["line"])
    output_columns = {
        "text": when(isnull("removed"), text).otherwise(deduplicated_text),
        "n_removed": size(removed),
        "removed": removed,
    }
    findings = Lookup.of_stored(written(removed_by_doc), 16 + 24 * size("removed"))
    return with_findings(docs, findings, output_columns)


def _document_key_from_location(place: str) -> Column:
    return struct(f"{place}.id", f"{place}.version").alias("document")


def _split_exact_duplicates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines with the same word set as an earlier ``partner``, and one row per set.

    Lines whose digest is known to be unique are neither shuffled nor materialised again.
    """
    duplicate_digests = lines.groupBy("digest").count().filter("count > 1")
    candidates, unique_lines = split_by_key(lines, duplicate_digests, "digest")
    first_lines = written(min_row_per_key(candidates, ["digest"], col("place")))
    lookup = Lookup.of_stored(
        first_lines.selectExpr("digest", "place AS partner"), row_bytes=40
    )
    duplicates = lookup.attach(candidates.select("digest", "place"), "digest").filter(
        "place <> partner"
    )
    distinct_sets = union_by_name([unique_lines, first_lines]).drop("digest")
    return duplicates.selectExpr("place", "partner", "1D AS jaccard"), distinct_sets


@dataclass(frozen=True)
class _SimilarityJoin:
    """A self-join that matches each distinct word set to an earlier similar set, if one exists."""

    texts: DataFrame
    sets: DataFrame
    threshold: Fraction
    n_postings: int

    @property
    def n_tasks(self) -> int:
        """The task count, which scales with corpus size and is a multiple of the core count."""
        cores = self.texts.sparkSession.sparkContext.defaultParallelism
        return cores * (self.n_postings // (cores * POSTINGS_PER_TASK) + 1)

    def matches(self) -> DataFrame:
        """Return one row of ``place``, ``partner`` and ``jaccard`` per set that has a match."""
        candidates = self._first_partners()
        exploded = candidates.select(
            "place", "size", explode("partners").alias("partner")
        )
        pairs = written(exploded.distinct())
        postings = candidates.drop("partners", "is_sliced")
        locations = candidates.filter("size(partners) > 0 OR NOT is_sliced").select(
            "place"
        )
        words = self._word_sets(locations.union(pairs.select("partner")))
        matches = self._verified(pairs, words)
        unmatched = written(
            postings.filter("is_open").join(matches, "place", "left_anti")
        )
        if not unmatched.isEmpty():
            remaining = self._rivals(unmatched, postings)
            matches = union_by_name(
                [matches, self._exhaustive_matches(remaining, words)]
            )
        earliest = F.min(struct("partner", "jaccard")).alias("match")
        return matches.groupBy("place").agg(earliest).select("place", "match.*")

    def _in_passes(
        self, n_bytes: float | None, run_pass: Callable[[int, int], DataFrame]
    ) -> DataFrame:
        """Split a shuffle of ``n_bytes`` into passes and union each ``run_pass`` result."""
        bytes_per_pass = max(
            self.n_postings * POSTING_DTYPE.itemsize // POSTING_PASSES + 1,
            MIN_PASS_BYTES,
        )
        n_passes = math.ceil((n_bytes or 1) / bytes_per_pass)
        return union_by_name(
            written(run_pass(pass_id, n_passes)) for pass_id in range(n_passes)
        )

    def _first_partners(self) -> DataFrame:
        """Return postings with their initial candidates in ``partners``.

        ``is_open`` marks postings that may have more candidates. The result includes every
        possible candidate of those postings, and omits most other postings.
        """
        threshold = self.threshold
        limit = INITIAL_CANDIDATES

        def find_candidates(batch: pa.RecordBatch) -> Columns:
            by_size = PostingsBySize(batch, threshold)
            salted = np.flatnonzero(by_size.column("slice") != UNSALTED)
            postings = Postings(
                by_size.rows.take(np.union1d(by_size.paired(), salted)), threshold
            )
            groups = postings.column("group")
            salts = postings.column("slice")
            all_rows = np.arange(len(groups))
            later, earlier = postings.first_partners(all_rows, all_rows, limit)
            n_candidates = np.bincount(later, minlength=len(groups))
            is_open = (salts != UNSALTED) | (n_candidates == limit)
            selected = np.flatnonzero(
                (n_candidates > 0) | np.isin(groups, groups[is_open])
            )
            return {
                "token": (groups - salts.clip(0))[selected],
                "place": postings.places(selected),
                **{name: postings.column(name)[selected] for name in _FILTER_FIELDS},
                "partners": to_list_array(
                    postings.places(earlier), n_candidates[selected]
                ),
                "is_open": is_open[selected],
                "is_sliced": salts[selected] != UNSALTED,
            }

        sets = self.sets.coalesce(self.n_tasks)
        hot_tokens = find_hot_tokens(sets, POSTINGS_PER_BUCKET)
        schema = f"{_POSTING_SCHEMA}, partners array<{LOCATION_TYPE}>, is_open boolean, is_sliced boolean"

        def run_pass(pass_id: int, n_passes: int) -> DataFrame:
            n_buckets = max(
                self.n_postings // n_passes // POSTINGS_PER_BUCKET, MIN_BUCKETS
            )
            return map_postings(
                build_postings(sets, hot_tokens, n_buckets, pass_id, n_passes),
                find_candidates,
                schema,
            )

        return self._in_passes(self.n_postings * POSTING_DTYPE.itemsize, run_pass)

    def _verified(self, pairs: DataFrame, words: DataFrame) -> DataFrame:
        """Return the candidate pairs whose full word sets meet the Jaccard threshold."""
        other_words = words.toDF("other", "other_words")
        overlap = size(array_intersect("words", "other_words")).cast("bigint")
        union_size = size("words") + size("other_words") - col("shared")

        def run_pass(pass_id: int, n_passes: int) -> DataFrame:
            in_pass = pmod(xxhash64("place"), lit(n_passes)) == pass_id
            return (
                salted_left_join(pairs.filter(in_pass), "partner", other_words, "other")
                .join(words.filter(in_pass), "place")
                .withColumn("shared", overlap)
                .select("place", "partner", "shared", union_size.alias("union"))
            )

        (n_bytes,) = pairs.agg(F.sum("size") * 2 * WORD_BYTES).first()
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            self._in_passes(n_bytes, run_pass)
            .filter(col("shared") * denominator >= col("union") * numerator)
            .select("place", "partner", (col("shared") / col("union")).alias("jaccard"))
        )

    def _rivals(self, probes: DataFrame, entries: DataFrame) -> DataFrame:
        """Return the probes that pass the filters with an earlier entry, plus those entries.

        The ``is_entry`` column distinguishes the two sides.
        """
        threshold = self.threshold

        def filter_candidates(batch: pa.RecordBatch) -> Columns:
            postings = PostingsBySize(batch, threshold)
            is_entry = postings.column("is_entry")
            later, earlier = map(np.flatnonzero, (~is_entry, is_entry))
            later = postings.with_partner(later, earlier, postings.is_after)
            selected = np.append(
                later, postings.with_partner(earlier, later, postings.is_before)
            )
            names = ("token", *_FILTER_FIELDS, "is_entry")
            columns = {name: postings.column(name)[selected] for name in names}
            return {"place": postings.places(selected), **columns}

        both_sides = union_by_name(
            side.withColumn("is_entry", lit(is_entry))
            for side, is_entry in [(probes, False), (entries, True)]
        )
        schema = f"{_POSTING_SCHEMA}, is_entry boolean"
        return written(
            self._map_meetings(both_sides, filter_candidates, schema).distinct()
        )

    def _exhaustive_matches(
        self, candidates: DataFrame, cached_words: DataFrame
    ) -> DataFrame:
        """Compare each probe in ``candidates`` with all earlier entries for the same token.

        Both sides carry their full word sets, so pairs are verified within each group. The texts
        are re-read only for sets missing from ``cached_words``, which requires a salted token.
        """
        threshold = self.threshold

        def find_first_match(batch: pa.RecordBatch) -> Columns:
            # The sort is stable, so a line's probe precedes its own entry and cannot self-match.
            postings = Postings(batch.sort_by("is_entry"), threshold)
            is_entry = postings.column("is_entry")
            word_set = functools.cache(
                lambda row: set(postings.rows["words"][row].values.tolist())
            )

            def compute_jaccard(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
                pairs = zip(later.tolist(), earlier.tolist())
                overlap = np.array(
                    [len(word_set(left) & word_set(right)) for left, right in pairs]
                )
                return overlap / (
                    postings.sizes[later] + postings.sizes[earlier] - overlap
                )

            def is_match(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
                return compute_jaccard(later, earlier) >= float(threshold)

            side_indices = map(np.flatnonzero, (~is_entry, is_entry))
            later, earlier = postings.first_partners(*side_indices, 1, is_match)
            return {
                "place": postings.places(later),
                "partner": postings.places(earlier),
                "jaccard": compute_jaccard(later, earlier),
            }

        locations = Lookup.of_stored(written(candidates.select("place").distinct()))
        words = cached_words.join(locations.join_side, "place", "left_semi")
        missing = written(locations.rows.join(words, "place", "left_anti"))
        if not missing.isEmpty():
            words = union_by_name([words, self._word_sets(missing)])
        schema = f"place {LOCATION_TYPE}, partner {LOCATION_TYPE}, jaccard double"
        return self._map_meetings(candidates, find_first_match, schema, words)

    def _map_meetings(
        self,
        postings: DataFrame,
        func: Callable[[pa.RecordBatch], Columns],
        schema: str,
        words: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to every combination of a token's probe slices and entry slices.

        Both sides are salted and replicated so that each combination forms its own group. Without
        ``words``, a slice may grow to the size of a bucket to reduce replication of the other side.
        """
        is_entry = col("is_entry")
        n_entries = count_if(is_entry)
        n_probes = count_if(~is_entry)
        slice_size = lit(POSTINGS_PER_SLICE)
        row_bytes = lit(POSTING_DTYPE.itemsize)
        if words is None:
            smaller_side = least(n_entries, n_probes, lit(POSTINGS_PER_BUCKET))
            slice_size = greatest(slice_size, smaller_side)
        else:
            row_bytes += WORD_BYTES * avg("size")
        entry_slices = ceil(n_entries / slice_size)
        probe_slices = ceil(n_probes / slice_size)
        token_stats = postings.groupBy("token").agg(
            entry_slices.alias("entry_slices"),
            probe_slices.alias("probe_slices"),
            ((n_entries * probe_slices + n_probes * entry_slices) * row_bytes).alias(
                "n_bytes"
            ),
        )
        joinable_tokens = written(token_stats.filter("n_bytes > 0"))
        (n_bytes,) = joinable_tokens.agg(F.sum("n_bytes")).first()
        salt_pair = when(is_entry, array("own", "other")).otherwise(
            array("other", "own")
        )
        salted = (
            Lookup.of_stored(joinable_tokens.drop("n_bytes"))
            .attach(postings, "token")
            .filter(isnotnull("entry_slices"))
            .withColumn("own", expr("if(is_entry, entry_slices, probe_slices)"))
            .withColumn("other", expr("if(is_entry, probe_slices, entry_slices)"))
            .withColumn("own", assign_salt("own", "place"))
            .withColumn("other", explode_salts("other"))
            .withColumn("group", xxhash64("token", salt_pair))
            .select("group", "token", "place", *_FILTER_FIELDS, "is_entry")
        )

        def run_pass(pass_id: int, n_passes: int) -> DataFrame:
            pass_df = salted.filter(pmod("group", lit(n_passes)) == pass_id)
            pass_df = pass_df if words is None else pass_df.join(words, "place")
            return map_groups(
                pass_df.select("*", "place.*").drop("place"), "group", func, schema
            )

        return self._in_passes(n_bytes, run_pass)

    def _word_sets(self, locations: DataFrame) -> DataFrame:
        """Re-read the given lines and return the ``place`` and distinct ``words`` of each."""

        def hash_words(lines: pa.Array) -> pa.ListArray:
            words = Words.of(lines)
            return to_list_array(words.hashes, np.diff(words.text_bounds()))

        line_numbers = locations.groupBy(_document_key_from_location("place")).agg(
            collect_set("place.line").alias("at")
        )
        line_lookup = Lookup.of_stored(written(line_numbers), 24 + 4 * size("at"))
        candidate_docs, *_ = split_by_findings(self.texts, line_lookup)
        lines = (
            line_lookup.attach(candidate_docs, "document")
            .filter(isnotnull("at"))
            .select(
                "document", "at", explode(array(split("text", "\n"))).alias("lines")
            )
            .withColumn("line", explode("at"))
            .selectExpr("struct(document.*, line) AS place", "lines[line] AS text")
        )
        words = array_distinct(apply_batched(hash_words, "text", "array<bigint>"))
        return written(
            lines.coalesce(self.n_tasks).select("place", words.alias("words"))
        )
