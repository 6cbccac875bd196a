"""Judges the quality of texts by their passages, learned from labels of whole documents.

A label says whether a document is good, not which part of it makes it so. So the model learns both: every
passage is encoded to a short vector, a gated attention gives each passage a weight within its document, and the weighted
mean of the vectors is what the document is scored by. A page of clean prose with a few lines of debris and a page of
debris thus differ in the passages that attention picks out.

A passage is seen through its characters (shares of letters, capitals, digits, marks and so on), the
lengths and repetitions of its words and windows of words, and the words themselves, hashed to a few places.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_analytics.llm.words import Words, hashed_words, run_hashes

#: Words of a passage. Passages of long texts are longer, so that there are at most MOST_PASSAGES.
PASSAGE_WORDS = 64
MOST_PASSAGES = 32
#: Labelled documents a model is fitted on, at most; with MOST_PASSAGES this bounds the data of the one task that fits it to about 100 MB.
SAMPLE = 8_000
#: Places that words are hashed to.
WORD_PLACES = 64
#: Consecutive words whose repetition within a document counts.
WINDOW = 5

#: The class of each byte: lower case, capital, digit, blank, line end, sentence mark, other mark, beyond ASCII.
CLASSES = 8
BYTE_CLASS = np.full(256, 6, np.uint8)
for _class, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), b" \t", b"\r\n\v\f", b".,;:?'\"()-"]):
    BYTE_CLASS[[*_bytes]] = _class
BYTE_CLASS[128:] = 7
FEATURES = CLASSES + 5 + WORD_PLACES

#: Features count as no farther from their mean than so many standard deviations, as in texts much longer than any learned from.
FARTHEST = 5

HIDDEN, GATES = 32, 16
EPOCHS, BATCH, STEP = 25, 256, 6e-3


def _share_repeated(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """For each group, the share of its hashed values that it holds before."""
    # the group in the low bits and a part of the value above it, so that one sort of plain numbers is enough
    low = np.uint64(int(count).bit_length())
    keys = np.sort((values << low) | groups.astype(np.uint64))
    again = keys[1:][keys[1:] == keys[:-1]] & ((np.uint64(1) << low) - np.uint64(1))
    return np.bincount(again.astype(np.int64), minlength=count) / np.maximum(np.bincount(groups, minlength=count), 1)


def _passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Features of the passages of some texts, and the edges between the texts' passages.

    A text without words is one passage without features.
    """
    length = np.diff(words.edges)
    size = np.maximum(PASSAGE_WORDS, -(-length // MOST_PASSAGES))
    edges = np.r_[0, np.cumsum(np.maximum(-(-length // size), 1))]
    count = edges[-1]
    features = np.zeros((count, FEATURES), np.float32)
    if not len(words.hashes):
        return features, edges
    row = words.of_rows()
    passage = edges[row] + (np.arange(len(row)) - words.edges[row]) // size[row]
    begins = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    spans = np.diff(np.r_[words.starts[begins], words.stops[-1]])
    classes = BYTE_CLASS[words.data[words.starts[0]:words.stops[-1]]]
    held = np.bincount(np.repeat(passage[begins], spans) * CLASSES + classes, minlength=count * CLASSES).reshape(count, CLASSES)
    features[:, :CLASSES] = held / np.maximum(held.sum(1, keepdims=True), 1)
    number = np.maximum(np.bincount(passage, minlength=count), 1)
    features[:, CLASSES] = np.bincount(passage, words.stops - words.starts, count) / number / 10
    features[:, CLASSES + 1] = np.log(number) / 5
    features[:, CLASSES + 2] = _share_repeated(passage, words.hashes, count)
    starts = np.flatnonzero(np.arange(len(row)) + WINDOW <= words.edges[row + 1])
    repeated = _share_repeated(row[starts], run_hashes(words.hashes, starts, starts + WINDOW), len(length))
    features[:, CLASSES + 3] = np.repeat(repeated, np.diff(edges))
    features[:, CLASSES + 4] = np.repeat(np.log1p(length) / 10, np.diff(edges))
    places = passage * WORD_PLACES + (words.hashes >> np.uint64(40)).astype(np.int64) % WORD_PLACES
    features[:, -WORD_PLACES:] = np.bincount(places, minlength=count * WORD_PLACES).reshape(count, -1) / number[:, None]
    return features, edges


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Attention(NamedTuple):
    """The fitted model: how passages are encoded, weighed and scored."""

    shift: np.ndarray
    scale: np.ndarray
    encoder: np.ndarray
    encoder_bias: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def forward(self, features: np.ndarray, edges: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents whose passages lie between ``edges``, and all steps to them."""
        x = np.clip((features - self.shift) * self.scale, -FARTHEST, FARTHEST)
        h = np.tanh(x @ self.encoder + self.encoder_bias)
        value, gate = np.tanh(h @ self.value), _sigmoid(h @ self.gate)
        raw = (value * gate) @ self.attention
        doc = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        weight = np.exp(raw - np.maximum.reduceat(raw, edges[:-1])[doc])
        weight /= np.add.reduceat(weight, edges[:-1])[doc]
        z = np.add.reduceat(weight[:, None] * h, edges[:-1])
        return {"x": x, "h": h, "value": value, "gate": gate, "doc": doc, "weight": weight, "z": z,
                "score": _sigmoid(z @ self.output + self.output_bias)}

    def gradients(self, features: np.ndarray, edges: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean log loss changes with each learned array."""
        s = self.forward(features, edges)
        h, weight, doc, value, gate = s["h"], s["weight"], s["doc"], s["value"], s["gate"]
        d_out = (s["score"] - labels) / len(labels)
        d_z = d_out[:, None] * self.output
        d_weight = (d_z[doc] * h).sum(1)
        d_raw = weight * (d_weight - np.add.reduceat(weight * d_weight, edges[:-1])[doc])
        d_gated = d_raw[:, None] * self.attention
        d_value, d_gate = d_gated * gate * (1 - value**2), d_gated * value * gate * (1 - gate)
        d_h = (weight[:, None] * d_z[doc] + d_value @ self.value.T + d_gate @ self.gate.T) * (1 - h**2)
        return {
            "encoder": s["x"].T @ d_h, "encoder_bias": d_h.sum(0), "value": h.T @ d_value, "gate": h.T @ d_gate,
            "attention": (value * gate).T @ d_raw, "output": s["z"].T @ d_out, "output_bias": d_out.sum(keepdims=True),
        }


def fit_attention(features: np.ndarray, edges: np.ndarray, labels: np.ndarray, seed: int = 11) -> Attention:
    """Fit the model to documents whose passages lie between ``edges``; labels are 0 or 1.

    The same rows in the same order give the same model. Without documents, every text scores 0.5.
    """
    rng = np.random.default_rng(seed)
    spread = features.std(0) if len(features) else np.ones(FEATURES)
    model = Attention(
        features.mean(0) if len(features) else np.zeros(FEATURES), 1 / np.maximum(spread, 0.01),
        rng.normal(0, FEATURES**-0.5, (FEATURES, HIDDEN)), np.zeros(HIDDEN),
        rng.normal(0, HIDDEN**-0.5, (HIDDEN, GATES)), rng.normal(0, HIDDEN**-0.5, (HIDDEN, GATES)),
        np.zeros(GATES), np.zeros(HIDDEN), np.zeros(1),
    )
    mean = {name: 0.0 for name in model._fields[2:]}
    square = dict(mean)
    steps = 0
    for epoch in range(EPOCHS if len(labels) else 0):
        order = rng.permutation(len(labels))
        for some in np.split(order, range(BATCH, len(order), BATCH)):
            sizes = edges[some + 1] - edges[some]
            inner = np.r_[0, np.cumsum(sizes)]
            rows = np.repeat(edges[some] - inner[:-1], sizes) + np.arange(inner[-1])
            steps += 1
            changes = {}
            for name, slope in model.gradients(features[rows], inner, labels[some]).items():
                now = getattr(model, name)
                slope = slope + 1e-4 * now
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                step = STEP * (1 - epoch / EPOCHS) * (1 - 0.99**steps) ** 0.5 / (1 - 0.9**steps)
                changes[name] = now - step * mean[name] / (np.sqrt(square[name]) + 1e-8)
            model = model._replace(**changes)
    return model


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for words in hashed_words(batch.column(1)):
            features, edges = _passages(words)
            packed += [features[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["label", "passages"])


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fits the model to the encoded documents of one task; without any, there is no row."""
    rows = sorted(row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
    if rows:
        passages = [np.frombuffer(packed, np.float32).reshape(-1, FEATURES) for _, packed in rows]
        edges = np.r_[0, np.cumsum([len(p) for p in passages])]
        model = fit_attention(np.concatenate(passages), edges, np.array([label for label, _ in rows], float))
        yield pa.RecordBatch.from_pylist([{name: array.ravel().tolist() for name, array in model._asdict().items()}],
                                         pa.schema([(name, pa.list_(pa.float64())) for name in model._fields]))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Attention:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    At most ``sample`` labels are used, chosen by a hash of the id, and at most twice as many documents, should ids
    repeat; their whole texts are read. Null labels and ids are left out.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("label"))
        .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    examples = texts.mapInArrow(_encoded, "label int, passages binary").limit(2 * sample)
    fitted = examples.coalesce(1).mapInArrow(_fit_task, ", ".join(f"{name} array<double>" for name in Attention._fields)).collect()
    if not fitted:
        return fit_attention(np.empty((0, FEATURES)), np.zeros(1, int), np.empty(0))
    learned = Attention(*(np.array(values) for values in fitted[0]))
    return learned._replace(encoder=learned.encoder.reshape(FEATURES, HIDDEN), value=learned.value.reshape(HIDDEN, GATES),
                            gate=learned.gate.reshape(HIDDEN, GATES))


def quality_score(text: Column, model: Attention) -> Column:
    """How likely each text is good, from 0 to 1, judged by its passages. Null texts score like empty ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [model.forward(*_passages(words))["score"] for words in hashed_words(texts)]
        return pa.array(np.concatenate(found) if found else np.empty(0), pa.float64())

    return score(text)
