"""Language identification by a bidirectional gated recurrent network over UTF-8 bytes.

The network reads windows of bytes in both directions and gives every position a
probability per language; a document's probabilities are the mean over all its positions.
It is trained in NumPy by backpropagation through time on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.tables import read_text_table

WINDOW = 64
HIDDEN = 8
# Bounds of the training sample, for each language.
TEXTS_PER_LANGUAGE = 600
SAMPLE_CHARS = 400
STEPS = 100
BATCH = 256
_BLOCK = 2048
UNKNOWN = "und"


@dataclass
class Direction:
    """One direction's weights: gate inputs by byte, recurrent weights, output weights."""

    by_byte: np.ndarray
    recurrent: np.ndarray
    out: np.ndarray


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [w for d in (self.forward, self.backward)
                for w in (d.by_byte, d.recurrent, d.out)] + [self.bias]


def new_model(languages: list[str], seed: int = 7) -> LanguageModel:
    rng = np.random.default_rng(seed)

    def direction():
        return Direction(*(rng.normal(0, s, shape).astype(np.float32) for s, shape in (
            (0.3, (256, 3 * HIDDEN)), (0.3, (HIDDEN, 3 * HIDDEN)), (0.3, (HIDDEN, len(languages))))))

    return LanguageModel(languages, direction(), direction(), np.zeros(len(languages), np.float32))


def _run(d: Direction, data: np.ndarray, valid: np.ndarray, reverse: bool, keep: bool):
    """Logits of one direction, (time, row, language); with ``keep`` also what training needs."""
    steps, rows = data.shape
    h = np.zeros((rows, HIDDEN), np.float32)
    logits = np.empty((steps, rows, d.out.shape[1]), np.float32)
    trace = []
    padded = not valid.all()
    for t in range(steps - 1, -1, -1) if reverse else range(steps):
        a = h @ d.recurrent
        x = d.by_byte[data[t]]
        gates = x[:, :2 * HIDDEN] + a[:, :2 * HIDDEN]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = reset * a[:, 2 * HIDDEN:]
        new += x[:, 2 * HIDDEN:]
        np.tanh(new, out=new)
        old = h
        h = old - new
        h *= update
        h += new
        if padded and reverse:
            h *= valid[t][:, None]
        if keep:
            trace.append((t, old, a[:, 2 * HIDDEN:], reset, update, new, h))
        np.matmul(h, d.out, out=logits[t])
    return logits, trace


def position_probabilities(model: LanguageModel, data: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Probability of each language at each position, (time, row, language)."""
    p = _run(model.forward, data, valid, False, False)[0]
    p += _run(model.backward, data, valid, True, False)[0]
    p += model.bias
    np.exp(np.minimum(p, 60, out=p), out=p)
    p /= p @ np.ones((p.shape[2], 1), np.float32)
    return p


def _gradient(d: Direction, data, valid, reverse, trace, d_logits) -> list[np.ndarray]:
    g_byte, g_rec, g_out = (np.zeros_like(w) for w in (d.by_byte, d.recurrent, d.out))
    back = np.zeros_like(trace[0][1])
    for t, old, a_new, reset, update, new, h in reversed(trace):
        g_out += h.T @ d_logits[t]
        dh = d_logits[t] @ d.out.T + back
        if reverse:
            dh = dh * valid[t][:, None]
        d_new = dh * (1 - update) * (1 - new * new)
        d_update = dh * (old - new) * update * (1 - update)
        d_reset = d_new * a_new * reset * (1 - reset)
        d_x = np.concatenate([d_reset, d_update, d_new], axis=1)
        d_a = np.concatenate([d_reset, d_update, d_new * reset], axis=1)
        g_rec += old.T @ d_a
        np.add.at(g_byte, data[t], d_x)
        back = dh * update + d_a @ d.recurrent.T
    return [g_byte, g_rec, g_out]


def train(texts: list[bytes], labels: list[str], steps: int = STEPS, seed: int = 7) -> LanguageModel:
    """Fit the network; every position of a text is labelled with the text's language."""
    languages = sorted(set(labels))
    model, rng = new_model(languages, seed), np.random.default_rng(seed)
    by_language = [[t for t, own in zip(texts, labels) if own == lang and t] for lang in languages]
    weights = model.weights()
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        data, valid = np.zeros((WINDOW, BATCH), np.uint8), np.zeros((WINDOW, BATCH), np.float32)
        truth = np.arange(BATCH) % len(languages)
        for row, k in enumerate(truth):
            text = by_language[k][rng.integers(len(by_language[k]))]
            start = rng.integers(max(1, len(text) - WINDOW + 1))
            part = np.frombuffer(text, np.uint8)[start:start + WINDOW]
            data[:len(part), row], valid[:len(part), row] = part, 1
        ahead, ahead_trace = _run(model.forward, data, valid, False, True)
        behind, behind_trace = _run(model.backward, data, valid, True, True)
        logits = ahead + behind + model.bias
        p = np.exp(logits - logits.max(axis=2, keepdims=True))
        p /= p.sum(axis=2, keepdims=True)
        p[:, np.arange(BATCH), truth] -= 1
        p *= valid[:, :, None] / valid.sum()
        gradients = [*_gradient(model.forward, data, valid, False, ahead_trace, p),
                     *_gradient(model.backward, data, valid, True, behind_trace, p),
                     p.sum(axis=(0, 1))]
        rate = 0.03 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, gradients, mean, spread):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return model


def classify(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Most probable language number and its probability for each text; whole texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    total = np.zeros((len(texts), len(model.languages)), np.float64)
    lengths = np.diff(offsets)
    if lengths.sum() == 0:
        return np.zeros(len(texts), int), np.zeros(len(texts))
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    windows = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(texts)), windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts, ends = offsets[owner] + nth * WINDOW, offsets[owner + 1]
    for at in range(0, len(owner), _BLOCK):
        own = slice(at, at + _BLOCK)
        where = starts[own] + np.arange(WINDOW)[:, None]
        valid = (where < ends[own]).astype(np.float32)
        p = position_probabilities(model, data[np.minimum(where, len(data) - 1)], valid)
        np.add.at(total, owner[own], np.einsum("trk,tr->rk", p, valid))
    total /= np.maximum(lengths, 1)[:, None]
    best = total.argmax(axis=1)
    return best, np.clip(total[np.arange(len(total)), best], 0, 1)


def sample_texts(docs: DataFrame, key: str = "doc_id", per_language: int = TEXTS_PER_LANGUAGE) -> list:
    """About ``per_language`` labelled texts of each language, a passage of each.

    Rows are chosen by a hash of their key against the language's share, so the sample is
    bounded, repeatable and needs no shuffle of texts. Every language is learned.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = docs.groupBy("lang").count().orderBy("lang").collect()
    if not counts:
        return []
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 40)) / F.lit(float(1 << 40))
    share = F.coalesce(*[F.when(F.col("lang") == r.lang, per_language / r["count"]) for r in counts])
    start = F.pmod(F.xxhash64(key, F.lit("start")),
                   F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    return docs.where(draw < share).select(
        key, "lang", F.substring(F.col("text"), start, F.lit(SAMPLE_CHARS)).alias("text")).collect()


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from the whole text.

    A null text, or one without a letter, is ``und`` with score 0, as is every text when
    nothing was learned. Columns of those two names in ``docs`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    @F.arrow_udf("struct<lang: string, score: double>")
    def label(texts: pa.Array) -> pa.Array:
        best, score = classify(model, texts)
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in best], pa.string()), pa.array(score)], ["lang", "score"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.withColumn("_label", label("text"))
            .withColumns({"lang_pred": F.when(readable, F.col("_label.lang")).otherwise(UNKNOWN),
                          "score": F.when(readable, F.col("_label.score")).otherwise(0.0)})
            .drop("_label"))


def fit(docs: DataFrame, key: str = "doc_id") -> LanguageModel | None:
    """Train on a sample of labelled documents; None where there are none."""
    rows = sorted(r for r in sample_texts(docs, key) if r.text)
    return train([r.text.encode() for r in rows], [r.lang for r in rows]) if rows else None


def held_out(key: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of their id, never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = read_text_table(spark, data_dir, "documents")
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
