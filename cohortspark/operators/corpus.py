"""Convert annotated documents into training batches and BIO tags for a span model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cohortspark.functions.arrays import count_leading, let, running_totals
from cohortspark.functions.spans import (
    labelled_span,
    longest_first,
    empty_spans,
    overlap,
)
from cohortspark.functions.text import token_count, tokens
from cohortspark.operators.rows import explode_structs
from cohortspark.operators.running import running_sum, with_running_aggregates

PARAGRAPH_BREAK = "\n\n"
OUTSIDE_TAG = "O"

# Each epoch's running token count is computed in 2 ** 16 range blocks of the shuffle hash.
_SHUFFLE_BLOCK_BITS = 16

# Number of low bits that hold the span rank in a packed (token start, span rank) pair.
_RANK_BITS = 32


def split_paragraphs(documents: DataFrame) -> DataFrame:
    """Split each document on blank lines and clip its ``spans`` to the fragments they overlap.

    Returns one row per fragment, including empty ones, with offsets relative to the fragment start.
    """

    def build_fragment(paragraph: Column, start: Column) -> Column:
        def clip_spans(length: Column) -> Column:
            bounds = struct(start.alias("start"), (start + length).alias("end"))
            clipped_spans = transform(
                F.filter("spans", lambda span: overlap(span, bounds)),
                lambda span: labelled_span(
                    greatest(span["start"] - start, lit(0)),
                    least(span["end"] - start, length),
                    span["label"],
                ),
            )
            return when(length > 0, clipped_spans).otherwise(empty_spans())

        return struct(
            start.alias("fragment_start"),
            paragraph.alias("fragment_text"),
            sort_array(array_distinct(let(F.length(paragraph), clip_spans))).alias(
                "fragment_spans"
            ),
        )

    def build_fragments(paragraphs: Column) -> Column:
        strides = transform(
            paragraphs, lambda paragraph: F.length(paragraph) + len(PARAGRAPH_BREAK)
        )
        return zip_with(
            paragraphs,
            F.slice(running_totals(strides), 1, size(paragraphs)),
            build_fragment,
        )

    exploded = explode_structs(
        documents,
        let(split("text", PARAGRAPH_BREAK), build_fragments),
        "fragment_index",
    )
    return exploded.select(
        "doc_id",
        "fragment_index",
        "fragment_start",
        "fragment_text",
        token_count(col("fragment_text")).alias("n_tokens"),
        col("fragment_spans").alias("spans"),
    )


def drop_unannotated(fragments: DataFrame) -> DataFrame:
    """Keep only the fragments with at least one gold span."""
    return fragments.filter(size("spans") > 0)


def tag_tokens(text: Column, spans: Column) -> Column:
    """Return the tokens of ``text`` as ``array<struct<start, end, token, tag>>`` with BIO tags.

    Tags are O, B-x or I-x. A token that overlaps several spans is assigned to the longest.
    """

    def apply_tags(
        all_tokens: Column, ranked_spans: Column, span_indices: Column
    ) -> Column:
        def tag_token(token: Column, index: Column) -> Column:
            span_index = get(span_indices, index)
            prefix = when(span_index == get(span_indices, index - 1), "I-").otherwise(
                "B-"
            )
            tag = concat(prefix, get(ranked_spans, span_index)["label"])
            return struct(
                token["start"].alias("start"),
                token["end"].alias("end"),
                token["text"].alias("token"),
                coalesce(tag, lit(OUTSIDE_TAG)).alias("tag"),
            )

        return transform(all_tokens, tag_token)

    def assign_and_tag(inputs: Column) -> Column:
        arrays = inputs["tokens"], inputs["ranked"]
        return let(
            _assign_tokens_to_spans(*arrays),
            lambda span_indices: apply_tags(*arrays, span_indices),
        )

    ranked_spans = longest_first(coalesce(spans, empty_spans()))
    return let(
        struct(tokens(text).alias("tokens"), ranked_spans.alias("ranked")),
        assign_and_tag,
    )


def _assign_tokens_to_spans(all_tokens: Column, ranked_spans: Column) -> Column:
    """Return the index of each token's first overlapping span, or the span count if it has none.

    Each span locates its tokens by binary search. Every (token, span) pair is packed into one
    integer that sorts by token and then by span, which avoids comparing every token to every span.
    """

    def pack_pair(token: Column, rank: Column) -> Column:
        return shiftleft(token["start"].cast("bigint"), _RANK_BITS) + rank

    def build_span_pairs(span: Column, rank: Column) -> Column:
        end_index = count_leading(
            all_tokens, lambda token: token["start"] < span["end"]
        )
        overlapping_tokens = let(
            count_leading(all_tokens, lambda token: token["end"] <= span["start"]),
            lambda n: F.slice(all_tokens, n + 1, greatest(end_index - n, lit(0))),
        )
        return transform(overlapping_tokens, lambda token: pack_pair(token, rank))

    def get_min_rank_per_token(sorted_pairs: Column) -> Column:
        def is_first_for_token(pair: Column, i: Column) -> Column:
            return (i == 0) | (
                pair.bitwiseXOR(get(sorted_pairs, i - 1)) >= 1 << _RANK_BITS
            )

        first_pairs = F.filter(sorted_pairs, is_first_for_token)
        return transform(
            first_pairs, lambda pair: (pair % (1 << _RANK_BITS)).cast("int")
        )

    fallback_pairs = transform(
        all_tokens, lambda token: pack_pair(token, size(ranked_spans))
    )
    span_pairs = flatten(transform(ranked_spans, build_span_pairs))
    return let(sort_array(concat(span_pairs, fallback_pairs)), get_min_rank_per_token)


def build_shuffled_batches(
    fragments: DataFrame, token_budget: int, epochs: int, seed: int
) -> DataFrame:
    """Return one row per ``epoch`` and ``batch_id``, with its ``fragments`` as an array of full rows.

    Each epoch orders all fragments by a seeded hash and starts a new batch at every multiple of
    ``token_budget``. Fragments are never split, so a batch can exceed the budget, but by less than
    the size of its last fragment. Ordering uses only ids and token counts; the text is joined back
    afterwards.
    """
    if token_budget < 1 or epochs < 1:
        raise ValueError("The token budget and the number of epochs must be positive")
    key_columns = ["doc_id", "fragment_index"]
    shuffled = fragments.select(
        *key_columns,
        "n_tokens",
        explode(sequence(lit(0), lit(epochs - 1))).alias("epoch")
    ).withColumn("lot", xxhash64(lit(seed), "epoch", *key_columns))
    block = shiftright("lot", 64 - _SHUFFLE_BLOCK_BITS)
    with_cumulative_tokens = with_running_aggregates(
        shuffled,
        ["epoch"],
        ["lot", *key_columns],
        block,
        so_far=running_sum(col("n_tokens")),
    )
    batch_id = floor((col("so_far") - col("n_tokens")) / token_budget).alias("batch_id")
    batch_entry = struct("lot", struct(*fragments.columns).alias("fragment"))
    return (
        with_cumulative_tokens.select(*key_columns, "epoch", "lot", batch_id)
        .join(fragments, key_columns)
        .groupBy("epoch", "batch_id")
        .agg(sort_array(collect_list(batch_entry))["fragment"].alias("fragments"))
    )
