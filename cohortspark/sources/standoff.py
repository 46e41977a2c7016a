"""Read and validate manually annotated texts in brat standoff format (Stenetorp et al., 2012).

A document is a ``.txt`` file. The matching ``.ann`` file has span lines such as
``T1<tab>cancer 10 18;19 30<tab>quote``, with half-open offsets in code points.
"""

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    get,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from cohortspark.functions.scalars import is_true
from cohortspark.functions.spans import labelled_span
from cohortspark.functions.text import text_between
from cohortspark.operators.rows import (
    create_literal_df,
    repartition_scan,
    union_by_name,
    explode_structs,
)
from cohortspark.scratch import written
from cohortspark.sources.files import to_qualified_uri
from cohortspark.sources.tables import Source, read_table

# Matches a span line up to its second tab. Group 1 captures the body: its label and offsets.
_SPAN_LINE_PATTERN = r"(?md)^T\d+\t(\S+ \d+ \d+(?:;\d+ \d+)*+)\t"

FILES_PER_TASK = 10_000


def read_standoff_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read from the source's ``standoff_folder`` if set, otherwise its ``standoff_files`` table."""
    if isinstance(source, Mapping) and "standoff_folder" in source:
        return read_standoff_folder(spark, source["standoff_folder"])
    return read_table(spark, source, "standoff_files")


def read_corpus(
    spark: SparkSession, source: Source, corpus: str | None = None
) -> DataFrame:
    """Read one corpus (all by default) and parse it with :func:`parse_annotated_documents`."""
    files = read_standoff_files(spark, source)
    documents = parse_annotated_documents(
        files.filter(col("file_path").startswith(corpus or ""))
    )
    return documents if corpus is None else documents.filter(col("corpus") == corpus)


def read_standoff_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read text and annotation files as ``file_path`` (relative to ``folder``) and ``file_text``.

    Spark's built-in readers skip empty files and names that begin with ``_`` or ``.``, but these
    are valid documents. Executors therefore list directories breadth-first and read the files
    through PyArrow filesystems, which require ``libhdfs`` on HDFS.
    """
    uri = re.sub("^s3a:", "s3:", to_qualified_uri(spark, folder))
    parallelism = spark.sparkContext.defaultParallelism

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for parent in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            entries = filesystem.get_file_info(fs.FileSelector(f"{root}/{parent}"))
            suffixes = [
                "/" if entry.type == fs.FileType.Directory else "" for entry in entries
            ]
            paths = [
                parent + entry.base_name + suffix
                for entry, suffix in zip(entries, suffixes)
            ]
            yield pa.record_batch({"file_path": pa.array(paths, pa.string())})

    @arrow_udf("string")
    def read_file_text(paths: pa.Array) -> pa.Array:
        filesystem, root = fs.FileSystem.from_uri(uri)
        texts = []
        for path in paths.to_pylist():
            with filesystem.open_input_stream(
                f"{root}/{path}", compression=None
            ) as file:
                texts.append(file.read().decode(errors="replace"))
        return pa.array(texts, pa.string())

    path, listings = col("file_path"), []
    pending_dirs = create_literal_df(spark, [("",)], "file_path string")
    while not pending_dirs.isEmpty():
        listings.append(
            written(pending_dirs.mapInArrow(list_directories, pending_dirs.schema))
        )
        pending_dirs = (
            listings[-1].filter(path.endswith("/")).repartition(parallelism, path)
        )
    files = union_by_name(listings).filter(
        path.endswith(".txt") | path.endswith(".ann")
    )
    n_partitions = max(parallelism, files.count() // FILES_PER_TASK)
    return written(
        files.repartition(n_partitions, path).withColumn(
            "file_text", read_file_text(path)
        )
    )


def parse_annotated_documents(files: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``corpus`` (top-level directory), ``text`` and ``spans`` per text file.

    ``spans`` holds the deduplicated, sorted gold spans. Non-span lines are ignored. Malformed span
    lines and invalid offsets are dropped; :func:`find_annotation_errors` reports them.
    """
    bodies = regexp_extract_all(
        coalesce("annotations", lit("")), lit(_SPAN_LINE_PATTERN), 1
    )
    valid_spans = F.filter(flatten(transform(bodies, _parse_spans)), _is_span_in_bounds)
    return _join_text_and_annotations(files, "left").select(
        "doc_id",
        substring_index("doc_id", "/", 1).alias("corpus"),
        "text",
        sort_array(array_distinct(valid_spans)).alias("spans"),
    )


def find_annotation_errors(files: DataFrame) -> DataFrame:
    """Report missing files and invalid span lines: ``file_path``, ``line_number``, ``problem``."""

    def validate_line(line: Column, index: Column) -> Column:
        body = get("bodies", index)
        span_texts = transform(
            _parse_spans(body),
            lambda span: text_between(col("text"), span["start"], span["end"]),
        )
        expected_quote = translate(array_join(span_texts, " "), "\n\r", "  ")
        quote = regexp_replace(line, r"\A[^\t]*\t[^\t]*\t|\r\z", "")
        error_type = (
            when(~line.startswith("T"), None)
            .when(body == "", "malformed")
            .when(~forall(_parse_spans(body), _is_span_in_bounds), "bad_offsets")
            .when(quote != expected_quote, "quote_differs")
            .when(array_position("bodies", body) <= index, "repeated")
        )
        return _error_struct(index + 1, error_type)

    errors = (
        when(isnull("annotations"), array(_error_struct(lit(0), lit("no_annotations"))))
        .when(isnull("text"), array(_error_struct(lit(0), lit("no_text"))))
        .otherwise(
            F.filter(
                transform("lines", validate_line),
                lambda error: error["problem"].isNotNull(),
            )
        )
    )
    bodies = transform(
        "lines", lambda line: regexp_extract(line, _SPAN_LINE_PATTERN, 1)
    )
    documents = (
        _join_text_and_annotations(files, "full")
        .withColumn("lines", split("annotations", "\n"))
        .withColumn("bodies", bodies)
    )
    extension = when(isnull("annotations"), ".txt").otherwise(".ann")
    return explode_structs(documents, errors).select(
        concat("doc_id", extension).alias("file_path"), "line_number", "problem"
    )


def _join_text_and_annotations(files: DataFrame, how: str) -> DataFrame:
    def select_by_extension(extension: str, content_col: str) -> DataFrame:
        stem = left("file_path", length("file_path") - len(extension))
        return files.filter(col("file_path").endswith(extension)).select(
            stem.alias("doc_id"), col("file_text").alias(content_col)
        )

    texts = repartition_scan(select_by_extension(".txt", "text"), "doc_id").withColumn(
        "n_chars", length("text")
    )
    return texts.join(select_by_extension(".ann", "annotations"), "doc_id", how)


def _parse_spans(body: Column) -> Column:
    """Parse ``label start end;start end`` into spans. Offsets that overflow an int become null."""
    return transform(
        split(regexp_replace(body, r"\A\S+ ", ""), ";"),
        lambda offsets: labelled_span(
            substring_index(offsets, " ", 1).try_cast("int"),
            substring_index(offsets, " ", -1).try_cast("int"),
            substring_index(body, " ", 1),
        ),
    )


def _is_span_in_bounds(span: Column) -> Column:
    return is_true((span["start"] < span["end"]) & (span["end"] <= col("n_chars")))


def _error_struct(line_number: Column, error_type: Column) -> Column:
    return struct(line_number.alias("line_number"), error_type.alias("problem"))
