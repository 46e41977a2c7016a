"""Token counting without materializing the tokens."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, try_divide

from cohortspark.llm.batches import apply_batched, segment_sums
from cohortspark.llm.lattice import TRIE_TEXT_BYTES, Lattice
from cohortspark.llm.pieces import Vocabulary


def with_token_count(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the length of each text's best segmentation (0 for null or empty text).

    Each task inserts the distinct pre-tokens of a batch into a trie and scores every shared
    prefix once. A terminal node stores its token count, and a text's count is the sum over its
    pre-tokens. No shuffle is needed, and the counts do not depend on how rows are batched.
    """

    def count_tokens(texts: pa.Array) -> np.ndarray:
        pretokens, bounds = vocabulary.pretokenize(texts)
        lattice = Lattice.of(pretokens.dictionary, vocabulary)
        terminal_counts = lattice.n_tokens[lattice.trie.terminals]
        return segment_sums(terminal_counts[pretokens.indices.to_numpy()], bounds)

    return docs.withColumn(
        "n_tokens", apply_batched(count_tokens, "text", "bigint", TRIE_TEXT_BYTES)
    )


def token_totals(docs: DataFrame, *keys: str) -> DataFrame:
    """Aggregate document and token statistics by ``keys``. Null keys form their own group."""
    return docs.groupBy(*keys).agg(
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
        try_divide(F.sum(octet_length("text")), F.sum("n_tokens")).alias(
            "bytes_per_token"
        ),
    )
