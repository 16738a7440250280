"""Text quality from raw bytes: a small convolutional network in numpy.

Every byte becomes a short vector. Filters slide over the whole text, two bytes
at a time, and each keeps its strongest answer within a chunk. Chunks overlap by
half, so nothing falls between two of them, and cover the text from end to end.
A hidden layer reads each chunk, and the mean over all chunks decides, so a
text's length does not shift its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import slices
from cinelake.operators.joins import sized_broadcast

# Texts of each label that the network learns from, and the most bytes it reads of one of them.
SAMPLE = 1500
SAMPLE_BYTES = 4096
WIDTH, STRIDE, SIZE, FILTERS, HIDDEN = 8, 2, 4, 24, 12
# Half a chunk, in filter positions.
HALF = 64
_SLICE_BYTES = 1 << 20
Weights = dict[str, np.ndarray]


def _start(seed: int = 5) -> Weights:
    random = np.random.default_rng(seed)
    shapes = {"bytes": (256, SIZE), "filters": (WIDTH * SIZE, FILTERS), "hidden": (FILTERS, HIDDEN), "out": (HIDDEN,)}
    scales = {"bytes": 1.0, "filters": (WIDTH * SIZE) ** -0.5, "hidden": (2 / FILTERS) ** 0.5, "out": HIDDEN**-0.5}
    weights = {name: (random.standard_normal(shape) * scales[name]).astype(np.float32) for name, shape in shapes.items()}
    return weights | {"filters_bias": np.zeros(FILTERS, np.float32), "hidden_bias": np.zeros(HIDDEN, np.float32), "out_bias": np.zeros(1, np.float32)}


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of every filter position of all texts, and the position at which each half chunk starts, by text.

    Texts are padded with zero bytes to whole half chunks, with two at least.
    The padding in front keeps the last window of one text clear of the next.
    """
    span, lead = HALF * STRIDE, WIDTH - STRIDE
    halves = [max(2, -(-(lead + len(t)) // span)) for t in texts]
    data = np.zeros(sum(halves) * span + WIDTH, np.uint8)
    at = np.concatenate(([0], np.cumsum(halves)))
    for text, begin in zip(texts, at * span + lead):
        data[begin : begin + len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, WIDTH)[: at[-1] * span : STRIDE], at


def _forward(weights: Weights, texts: list[bytes]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The logit of each text, and what the learning step needs of the way there."""
    windows, at = _windows(texts)
    # Many small products instead of one large: numpy spreads those over all cores, which Spark's other tasks need.
    by_half = weights["bytes"][windows].reshape(-1, HALF, WIDTH * SIZE) @ weights["filters"]
    half = by_half.max(axis=1)
    # A chunk is two neighbouring halves of one text.
    first = np.setdiff1d(np.arange(at[-1]), at[1:] - 1)
    text = np.searchsorted(at, first, side="right") - 1
    pooled = np.maximum(np.maximum(half[first], half[first + 1]) + weights["filters_bias"], 0)
    hidden = np.maximum(np.einsum("cf,fh->ch", pooled, weights["hidden"]) + weights["hidden_bias"], 0)
    chunks = np.diff(at) - 1
    starts = np.concatenate(([0], np.cumsum(chunks)[:-1]))
    mean = np.add.reduceat(hidden, starts) / chunks[:, None]
    way = {"windows": windows, "by_half": by_half, "half": half, "first": first, "text": text, "pooled": pooled, "hidden": hidden, "chunks": chunks, "mean": mean}
    return mean @ weights["out"] + weights["out_bias"], way


def _gradients(weights: Weights, way: dict[str, np.ndarray], slope: np.ndarray) -> Weights:
    """Gradients of a loss whose derivative by each text's logit is ``slope``."""
    grow = {"out": way["mean"].T @ slope, "out_bias": slope.sum(keepdims=True)}
    hidden = np.outer(slope / way["chunks"], weights["out"])[way["text"]] * (way["hidden"] > 0)
    grow |= {"hidden": np.einsum("cf,ch->fh", way["pooled"], hidden), "hidden_bias": hidden.sum(axis=0)}
    pooled = np.einsum("ch,fh->cf", hidden, weights["hidden"]) * (way["pooled"] > 0)
    grow["filters_bias"] = pooled.sum(axis=0)
    # Only the position with a chunk's strongest answer takes part.
    half, first = way["half"], way["first"]
    best = first[:, None] + (half[first + 1] > half[first])
    filters = np.broadcast_to(np.arange(FILTERS), best.shape)
    at = best * HALF + way["by_half"].argmax(axis=1)[best, filters]
    chunk, filter_ = np.nonzero(pooled)
    windows = way["windows"][at[chunk, filter_]]
    inputs, change = weights["bytes"][windows].reshape(len(chunk), -1), pooled[chunk, filter_]
    grow["filters"] = np.stack([np.einsum("n,nw->w", change[filter_ == f], inputs[filter_ == f]) for f in range(FILTERS)], axis=1)
    back = (weights["filters"].T[filter_] * change[:, None]).reshape(-1, SIZE)
    grow["bytes"] = np.stack([np.bincount(windows.ravel(), back[:, i], 256) for i in range(SIZE)], axis=1)
    return grow


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.astype(float), -40, 40)))


def fit_network(texts: list[bytes], labels: np.ndarray, shares: tuple[float, float], steps: int = 800, batch: int = 32) -> Weights:
    """Weights learnt from ``texts`` with ``labels`` 0 or 1 by stochastic gradient descent (Adam).

    ``shares`` are the labels' shares among all labelled texts: however many of
    each are given, the network's scores are probabilities at those shares.
    """
    weights, random = _start(), np.random.default_rng(3)
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    given = np.bincount(labels, minlength=2) / len(labels)
    weight = np.array([s / g if g else 0.0 for s, g in zip(shares, given)])[labels]
    order = np.concatenate([random.permutation(len(texts)) for _ in range(1 + steps * batch // len(texts))])
    for step in range(1, steps + 1):
        part = order[(step - 1) * batch : step * batch]
        logits, way = _forward(weights, [texts[i] for i in part])
        slope = ((_sigmoid(logits) - labels[part]) * weight[part] / len(part)).astype(np.float32)
        rate = 0.004 * (1 - step / (steps + 1))
        for name, change in _gradients(weights, way, slope).items():
            mean, square = moments[name]
            mean += 0.1 * (change - mean)
            square += 0.01 * (change * change - square)
            weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return weights


def train_quality_model(documents: DataFrame, labels: DataFrame) -> Weights | None:
    """Learn from ``documents`` (``doc_id, text``) as ``labels`` (``doc_id, quality``) marks them.

    Reads up to ``SAMPLE`` texts of each label, chosen by a hash of their id, and
    ``SAMPLE_BYTES`` of each, from a place that also follows from the id. Labels other
    than 0 and 1 and ids without a document are passed over; a null text counts as
    empty. Without labelled documents there is nothing to learn: ``None``.
    """
    marked = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    mark = F.xxhash64("doc_id")
    counts = dict(marked.groupBy("quality").count().collect())
    if not counts:
        return None
    chosen = [marked.where(F.col("quality") == q).orderBy(mark, "doc_id").limit(SAMPLE) for q in (0, 1)]
    chosen = sized_broadcast(chosen[0].union(chosen[1]))
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    begin = F.pmod(mark, F.greatest(F.length(data) - SAMPLE_BYTES, F.lit(0)) + 1).cast("int") + 1
    sample = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", F.substring(data, begin, F.lit(SAMPLE_BYTES)).alias("data"), "quality")
    rows = sample.orderBy("doc_id", "quality", "data").limit(4 * SAMPLE).collect()
    if not rows:
        return None
    all_labels = sum(counts.values())
    shares = (counts.get(0, 0) / all_labels, counts.get(1, 0) / all_labels)
    return fit_network([bytes(r["data"]) for r in rows], np.array([r["quality"] for r in rows]), shares)


def _score(weights: Weights) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=_SLICE_BYTES):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            scores = _sigmoid(_forward(weights, [t or b"" for t in texts])[0])
            yield pa.record_batch([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return run


def score_quality(documents: DataFrame, weights: Weights | None) -> DataFrame:
    """``doc_id, score`` for every row of ``documents`` (``doc_id, text``): the probability of label 1.

    Whole texts are read. A null text is scored like an empty one. Without a
    model every score is 0.5.
    """
    docs = documents.select("doc_id", F.col("text").cast("string"))
    if weights is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    return docs.mapInArrow(_score(weights), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
