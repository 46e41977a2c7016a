"""Run inference with an externally trained span model, such as a neural network."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cohortspark.functions.spans import SPANS_TYPE

# Maps a batch of texts to each text's (start, end, label) spans, with offsets in code points.
SpanModel = Callable[[list[str]], Iterable[Iterable[tuple[int, int, str]]]]

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "label": pa.string()})


def external_extractor(
    load_model: Callable[[], SpanModel],
) -> Callable[[Column], Column]:
    """Return a UDF that maps a text column to the spans predicted by a model.

    ``load_model`` runs once per task, on the executor. The result can be scored like any extractor,
    or passed to ``explode_mentions`` to annotate its spans with sections, qualifiers and dates.
    """

    @arrow_udf(SPANS_TYPE)
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for texts in batches:
            predictions = model(texts.fill_null("").to_pylist())
            yield pa.array(
                [sorted(map(tuple, spans)) for spans in predictions],
                pa.list_(_SPAN_TYPE),
            )

    return extract
