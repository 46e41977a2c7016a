"""Passage-level deduplication by hashing lines, paragraphs or sliding word windows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    lower,
    md5,
    min_by,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    zip_with,
)

from cohortspark.functions.arrays import let, running_totals
from cohortspark.llm.documents import (
    document_key,
    doc_id_from_key,
    split_by_findings,
    split_by_key,
    with_findings,
    remove_units,
)
from cohortspark.llm.word_windows import stretches, extract_windows
from cohortspark.operators.joins import Lookup
from cohortspark.operators.rows import min_row_per_key, union_by_name, explode_structs
from cohortspark.scratch import written

# Each pattern matches a single newline: any for lines, one ending a blank line for paragraphs.
SEPARATORS = {"line": "\n", "paragraph": r"\n(?<=\n[ \t\r]{0,80}\n)"}

WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"

REMOVED_TYPE = (
    "array<struct<start:int,end:int,unit:int,kept_doc_id:bigint,kept_start:int>>"
)


def remove_repeated_passages(
    docs: DataFrame, unit: str = "line", min_words: int = 5, rank: Column | None = None
) -> DataFrame:
    """Deduplicate lines or paragraphs in ``text``, keeping the first occurrence of each.

    Units match if they have the same words, ignoring case, punctuation and whitespace. Documents
    are ordered by ``rank`` (such as a crawl date, nulls last) and then by id. Duplicates within a
    document also count. Consecutive duplicate units form a passage, and passages shorter than
    ``min_words`` words are kept because short matches occur by chance. Units with no words are
    always kept, and a null text stays null.

    With ``unit="word"``, a passage can start and end at any word, regardless of line breaks. A
    word is removed if it is in a window of ``min_words`` words that also starts at an earlier
    position. Each contiguous run of such words counts as one removed unit. Its index is that of
    its first word, and its retained occurrence is the first occurrence of its first window.

    Adds ``n_removed``, ``removed_chars`` and ``removed``. The last holds each removed unit's
    offsets and index in the original text, and the document and offset of the retained occurrence.
    """
    if unit not in (*SEPARATORS, "word"):
        raise ValueError(f"unit must be one of {', '.join(SEPARATORS)}, word")
    texts = docs.select(
        document_key(), (lit(0) if rank is None else rank).alias("rank"), "text"
    )
    text = col("row.text")
    removed = coalesce("removed", array().cast(REMOVED_TYPE))
    if unit == "word":
        removals = _merge_into_passages(
            _find_duplicate_windows(texts, max(min_words, 1))
        )
        deduped_text = _remove_spans(text, removed)
    else:
        duplicates = _find_duplicate_units(
            written(_unit_occurrences(texts, SEPARATORS[unit]))
        )
        removals = _filter_long_passages(duplicates, min_words)
        deduped_text = remove_units(split(text, SEPARATORS[unit]), removed["unit"])

    removal_struct = struct("start", "end", "unit", "kept_doc_id", "kept_start")
    removals_by_doc = removals.groupBy("document").agg(
        sort_array(collect_list(removal_struct)).alias("removed"),
        F.sum(col("end") - col("start")).alias("removed_chars"),
    )
    output_columns = {
        "text": when(isnull("removed"), text).otherwise(deduped_text),
        "n_removed": size(removed),
        "removed_chars": coalesce("removed_chars", lit(0)),
        "removed": removed,
    }
    findings = Lookup.of_stored(written(removals_by_doc), 24 + 24 * size("removed"))
    return with_findings(docs, findings, output_columns)


def _find_duplicate_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return duplicate windows, individually or as whole stretches, with their first occurrence.

    An exact duplicate of a whole stretch is handled as one row. Distinct stretches can only have
    windows in common if they share an anchor, so only those are compared window by window.
    """
    all_stretches = written(stretches(texts, window_size))
    candidates = written(_filter_shared_anchors(all_stretches))
    first_stretches = written(min_row_per_key(candidates, ["digest"], _place()))
    duplicate_windows = written(
        _find_duplicate_units(
            written(
                _expand_to_windows(
                    texts, _filter_shared_anchors(first_stretches), window_size
                )
            )
        )
    )

    own_position = struct(
        doc_id_from_key(col("document")).alias("kept_doc_id"),
        expr("start AS kept_start"),
    )
    window_origins = duplicate_windows.selectExpr(
        "document", "ordinal", "struct(kept_doc_id, kept_start) AS kept"
    )
    stretch_origins = first_stretches.join(
        window_origins, ["document", "ordinal"], "left"
    ).select(
        "digest",
        struct("document", "ordinal").alias("first"),
        coalesce("kept", own_position).alias("kept"),
    )
    duplicate_stretches = (
        Lookup.of_stored(written(stretch_origins), row_bytes=64)
        .attach(candidates.drop("rank", "anchor"), "digest")
        .filter(col("first") != struct("document", "ordinal"))
        .select("*", "kept.*")
    )
    return union_by_name(
        [duplicate_windows, duplicate_stretches.select(duplicate_windows.columns)]
    )


def _filter_shared_anchors(df: DataFrame) -> DataFrame:
    """Keep stretches that share an anchor with another. May include a few false positives."""
    return split_by_key(df, df.groupBy("anchor").count().filter("count > 1"), "anchor")[
        0
    ]


def _expand_to_windows(
    texts: DataFrame, selected: DataFrame, window_size: int
) -> DataFrame:
    """Expand the ``selected`` stretches into windows by rereading the source texts."""
    stretch_list = collect_list(struct("ordinal", "n_words")).alias("stretches")
    stretches_by_doc = written(selected.groupBy("document").agg(stretch_list))
    lookup = Lookup.of_stored(stretches_by_doc, 24 + 16 * size("stretches"))
    candidates, *_ = split_by_findings(texts, lookup)
    return extract_windows(
        lookup.attach(candidates, "document").filter(isnotnull("stretches")),
        window_size,
    )


def _merge_into_passages(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows and stretches into passages. Assumes none is nested."""
    doc_window = Window.partitionBy("document").orderBy("ordinal")
    previous_end = lag(col("ordinal") + col("n_words")).over(doc_window)
    return (
        duplicates.withColumn("opens", col("ordinal") > previous_end)
        .withColumn("passage", count_if("opens").over(doc_window))
        .groupBy("document", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("ordinal").alias("unit"),
            *(
                min_by(name, "ordinal").alias(name)
                for name in ("kept_doc_id", "kept_start")
            ),
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``. The spans must be sorted and non-overlapping."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    parts = zip_with(
        starts, ends, lambda start, end: text.substr(start + 1, end - start)
    )
    return array_join(parts, "")


def _place() -> Column:
    return struct(isnull("rank").alias("unranked"), "rank", "document", "start")


def _unit_occurrences(texts: DataFrame, separator: str) -> DataFrame:
    """Return each unit's ``digest`` and position. Units with no words get no row or ``ordinal``."""

    def build_unit_structs(units: Column, starts: Column) -> Column:
        return transform(
            units,
            lambda content, index: struct(
                index.alias("unit"),
                get(starts, index).alias("start"),
                (get(starts, index + 1) - 1).alias("end"),
                trim(regexp_replace(lower(content), WORD_SEPARATOR, " ")).alias(
                    "words"
                ),
            ),
        )

    def build_nonempty_units(units: Column) -> Column:
        starts = running_totals(transform(units, lambda content: length(content) + 1))
        unit_structs = let(starts, lambda offsets: build_unit_structs(units, offsets))
        return F.filter(unit_structs, lambda unit: unit["words"] != "")

    units = explode_structs(
        texts, let(split("text", separator), build_nonempty_units), "ordinal"
    )
    n_spaces = octet_length("words") - octet_length(replace("words", lit(" ")))
    derived_columns = {"digest": unhex(md5("words")), "n_words": n_spaces + 1}
    return units.withColumns(derived_columns).drop("text", "words")


def _find_duplicate_units(occurrences: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each digest, with the position of the first."""
    first_occurrences = written(
        occurrences.groupBy("digest")
        .agg(F.min(_place()).alias("kept"), count("*").alias("n"))
        .filter("n > 1")
        .selectExpr(
            "digest", "kept.document AS kept_document", "kept.start AS kept_start"
        )
    )
    return (
        Lookup.of_stored(first_occurrences, row_bytes=40)
        .attach(occurrences.drop("rank"), "digest")
        .filter("kept_document <> document OR kept_start <> start")
        .withColumn("kept_doc_id", doc_id_from_key(col("kept_document")))
        .drop("digest", "kept_document")
        .distinct()
    )


def _filter_long_passages(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Keep the duplicate units that belong to a passage of at least ``min_words`` words.

    Uses gaps and islands: ordinal minus row number is constant within a run of consecutive units.
    """
    doc_window = Window.partitionBy("document").orderBy("ordinal")
    passage_window = Window.partitionBy("document", "passage")
    return (
        duplicates.withColumn("passage", col("ordinal") - row_number().over(doc_window))
        .withColumn("passage_words", F.sum("n_words").over(passage_window))
        .filter(col("passage_words") >= min_words)
    )
