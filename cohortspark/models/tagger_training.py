"""Data-parallel training of the span tagger by parameter mixing (McDonald et al., 2010).

In each epoch the shuffled batches are split into shards of bounded size. Every shard trains its
own copy of the current model, and Spark averages the weight deltas per feature. The shard count
depends on corpus size rather than cluster size, so training is reproducible across clusters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    floor,
    get,
    transform,
)

from cohortspark.functions.arrays import constant
from cohortspark.functions.text import normalize
from cohortspark.models.tagger import (
    MAX_LABELS,
    SpanTagger,
    TokenBatch,
    dense_weights,
    model_input,
    tag_names,
    tag_scores,
)
from cohortspark.operators.corpus import build_shuffled_batches, tag_tokens
from cohortspark.scratch import materialize

BATCHES_PER_SHARD = 8
PASSES_PER_SHARD = 4

# Weight deltas are quantised to integer multiples of this unit, so their sum is order-independent.
_WEIGHT_DELTA_UNIT = 1e-6

# Skip tokens whose gold tag is already at least this probable, as their gradient is negligible.
_CONFIDENCE_THRESHOLD = 0.97


def train_tagger(
    fragments: DataFrame,
    epochs: int,
    token_budget: int,
    learning_rate: float,
    seed: int,
) -> Iterator[SpanTagger]:
    """Train on annotated fragments and yield the model after each epoch."""
    fragments = materialize(fragments)
    label_rows = (
        fragments.select(explode("spans.label")).distinct().take(MAX_LABELS + 1)
    )
    model = SpanTagger.untrained(sorted(label for (label,) in label_rows))

    text = col("fragment_text")
    tag_vocab = constant(tag_names(model.labels), "array<string>")
    tag_ids = transform(
        tag_tokens(normalize(text), col("spans")),
        lambda token: (array_position(tag_vocab, token["tag"]) - 1).cast("tinyint"),
    )
    training_cols = (model_input(text).alias("tokens"), tag_ids.alias("tags"))
    examples = fragments.select("doc_id", "fragment_index", "n_tokens", *training_cols)
    batches = materialize(build_shuffled_batches(examples, token_budget, epochs, seed))
    for epoch in range(epochs):
        model = _train_epoch(
            model, batches.filter(col("epoch") == epoch), learning_rate
        )
        yield model


def _train_epoch(
    model: SpanTagger, batches: DataFrame, learning_rate: float
) -> SpanTagger:
    broadcast_model = model.broadcast(batches.sparkSession)
    n_tags = model.weights.shape[1]
    mean_deltas = [F.sum(get("change", tag)) / count("*") for tag in range(n_tags)]
    averaged = (
        batches.withColumn("shard", floor(col("batch_id") / BATCHES_PER_SHARD))
        .repartition(batches.sparkSession.sparkContext.defaultParallelism, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _train_shard(shard, *broadcast_model.value, learning_rate),
            "feature bigint, change array<bigint>",
        )
        .groupBy("feature")
        .agg(array(*mean_deltas).alias("change"))
        .toArrow()
    )
    broadcast_model.destroy()
    updated_features = averaged["feature"].to_numpy()
    deltas = (
        averaged["change"].combine_chunks().flatten().to_numpy().reshape(-1, n_tags)
    )
    weights = dense_weights(model.features, model.weights)
    weights[updated_features] += deltas * _WEIGHT_DELTA_UNIT
    features = np.union1d(model.features, updated_features)
    return SpanTagger(model.labels, features, weights[features])


def _train_shard(
    shard: pa.Table,
    model_features: np.ndarray,
    model_weights: np.ndarray,
    learning_rate: float,
) -> pa.Table:
    """Take AdaGrad steps on the softmax loss, one per batch, and return the weight deltas."""
    batches = shard.sort_by("batch_id")["fragments"].combine_chunks()
    fragments = batches.flatten()
    tokens = TokenBatch(fragments.field("tokens"))
    gold_tags = fragments.field("tags").flatten().to_numpy()
    shard_features, features = np.unique(tokens.features(), return_inverse=True)
    bounds = tokens.row_starts[batches.offsets.to_numpy()]

    rows = np.searchsorted(model_features, shard_features)
    in_model = rows < np.searchsorted(model_features, shard_features, "right")
    initial_weights = np.zeros(
        (len(shard_features), model_weights.shape[1]), np.float32
    )
    initial_weights[in_model] = model_weights[rows[in_model]]
    weights = initial_weights.copy()
    grad_sq_sum = np.ones_like(initial_weights)
    for start, end in list(zip(bounds, bounds[1:])) * PASSES_PER_SHARD:
        active_rows, gradient = _gradient(
            weights, features[:, start:end], gold_tags[start:end]
        )
        grad_sq_sum[active_rows] += gradient**2
        weights[active_rows] -= (
            learning_rate * gradient / np.sqrt(grad_sq_sum[active_rows])
        )

    deltas = np.rint((weights - initial_weights) / _WEIGHT_DELTA_UNIT).astype(np.int64)
    is_updated = deltas.any(axis=1)
    offsets = np.arange(is_updated.sum() + 1, dtype=np.int32) * deltas.shape[1]
    rows = pa.ListArray.from_arrays(offsets, deltas[is_updated].ravel())
    return pa.table({"feature": shard_features[is_updated], "change": rows})


def _gradient(
    weights: np.ndarray, features: np.ndarray, gold_tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse gradient of one batch's loss as weight row indices and their gradients."""
    scores = tag_scores(weights, features)
    error = np.exp(scores - scores.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    token_indices = np.arange(len(gold_tags))
    low_confidence = error[token_indices, gold_tags] < _CONFIDENCE_THRESHOLD
    error[token_indices, gold_tags] -= 1
    active_rows, inverse = np.unique(features[:, low_confidence], return_inverse=True)
    errors = np.tile(error[low_confidence], (len(features), 1))
    tag_grads = [
        np.bincount(inverse.ravel(), errors[:, tag]) for tag in range(weights.shape[1])
    ]
    return active_rows, np.column_stack(tag_grads)
