"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import itertools
import random
import re

import pytest
import xxhash

from cohortspark.llm import hamming, jobs
from cohortspark.llm.hamming import hamming_links
from cohortspark.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from cohortspark.operators import joins
from cohortspark.operators.rows import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    random_text,
    create_documents,
)
from tests.support import collect_sorted_rows


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return [min(components[node]) for node in nodes]


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One two",
        "a b c d",
        "A a a a b",
        random_text(random.Random(15), 70_000),
    ]
    actual = collect_by_doc_id(
        documents(spark, texts).withColumn("bits", fingerprint("text")), "bits"
    )
    assert [bits % 2**64 for bits in actual] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    ("radius", "rows_per_stem"), [(0, 999), (1, 999), (3, 999), (3, 3), (4, 999)]
)
def test_hamming_links_yield_same_components_as_all_pairs(
    spark, monkeypatch, radius, rows_per_stem
):
    monkeypatch.setattr(hamming, "ROWS_PER_STEM", rows_per_stem)
    rng = random.Random(16)
    values = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(12))]
    for _ in range(150):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(rng.choice(values) ^ flip_mask)
    signed = sorted({value - 2**63 for value in values})
    df = create_literal_df(spark, zip(signed), "fingerprint bigint")
    edges = set(collect_sorted_rows(hamming_links(df, radius)))
    all_edges = {
        pair
        for pair in itertools.combinations(signed, 2)
        if hamming_distance(*pair) <= radius
    }
    assert edges <= all_edges
    assert reference_component_roots(signed, edges) == reference_component_roots(
        signed, all_edges
    )


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "salted"])
def test_near_duplicate_groups_match_brute_force(spark, tmp_path, monkeypatch, large):
    if large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    rng = random.Random(17)
    texts = [random_text(rng, 300) for _ in range(8)]
    for _ in range(90):
        texts.append(replace_random_words(rng, rng.choice(texts), rng.randint(0, 3)))
    texts += texts[:1] * 50 + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a in ids
        for b in range(a)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = list(
        zip(
            ids,
            map("{:016x}".format, fingerprints),
            reference_component_roots(ids, edges),
        )
    )
    assert collect_sorted_rows(jobs.near_copies(spark, tmp_path)) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (None, "a b"),
        (4, "A B"),
        (4, "A B"),
        (4, "other"),
        (None, "own"),
        (7, None),
        (6, " "),
    ]
    docs = create_documents(spark, rows)
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (None, "own"),
        (4, "A B"),
        (4, "other"),
        (6, " "),
    ]
    assert collect_sorted_rows(
        group_near_duplicates(docs), "doc_id", "component_id"
    ) == [
        (None, None),
        (None, 4),
        *[(4, 4)] * 3,
        (6, 6),
        (7, 6),
    ]
