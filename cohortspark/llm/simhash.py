"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

import itertools

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    md5,
    min_by,
    struct,
    to_json,
)

from cohortspark.llm.batches import apply_batched, encode_texts
from cohortspark.llm.documents import attach_findings, document_key, doc_id_from_key
from cohortspark.llm.hamming import BITS, hamming_links
from cohortspark.operators.components import find_component_roots
from cohortspark.operators.joins import Lookup
from cohortspark.scratch import written

HASH_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingle hashes.

    Words are split on ASCII whitespace, ASCII letters are lowercased, and shingles are hashed with
    XXH64. Repeated shingles count every time. A text with fewer than ``shingle_words`` words is a
    single shingle, and a null text or one with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words))))
        )
        digests = map(
            xxhash.xxh64_digest, map(b" ".join, shingles), itertools.repeat(HASH_SEED)
        )
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(
            -1, BITS
        )
        majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
        return int.from_bytes(np.packbits(majority).tobytes(), signed=True)

    return apply_batched(
        lambda texts: list(map(compute_simhash, encode_texts(texts))), text, "bigint"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``, so all texts with no words are linked too. ``component_id`` is the smallest
    id in the connected component, and is null only if no document in the component has an id.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        doc_id_from_key(col("document")).alias("doc_id"),
        "fingerprint",
        doc_id_from_key(col("first")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group, from its first document."""
    duplicates = Lookup.of(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("document", (col("document") != col("first")).alias("is_copy"))
        .count()
        .filter("is_copy OR count > 1")
        .drop("count")
    )
    keyed = docs.select(document_key(), struct("*").alias("row"))
    flagged = attach_findings(keyed, duplicates)
    deduped = flagged.filter(isnull("is_copy")).select("row")
    # Only shuffle full rows when a retained document has several rows and one must be selected.
    if not duplicates.rows.filter("NOT is_copy").isEmpty():
        selected_row = min_by("row", md5(to_json("row"))).alias("row")
        deduped = deduped.union(
            flagged.filter("NOT is_copy")
            .groupBy("document")
            .agg(selected_row)
            .select("row")
        )
    return deduped.select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` and ``fingerprint``, and the ``first`` document of its group.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    fingerprints = written(
        docs.select(
            document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    # Repartition explicitly: AQE would coalesce these narrow rows into a few files, and each row
    # expands 137-fold in the search.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = written(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("document").alias("first"), count("*").alias("n_rows"))
        .repartition(n_partitions, "first")
    )
    roots = find_component_roots(hamming_links(distinct, max_distance), "one", "other")
    components = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = written(components.withColumn("root", coalesce("root", "fingerprint")))
    groups = (
        components.groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("n_rows").alias("n_rows"))
        .filter("n_rows > 1")
        .drop("n_rows")
    )
    members = Lookup.of(groups).attach(components.select("fingerprint", "root"), "root")
    first_doc_lookup = Lookup.of(members.filter(isnotnull("first")).drop("root"))
    return first_doc_lookup.attach(fingerprints, "fingerprint").withColumn(
        "first", coalesce("first", "document")
    )
