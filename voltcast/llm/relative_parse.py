"""Substring deduplication on words by relative Lempel-Ziv parsing.

Texts that share an anchor form a reference block. Every window of the block is indexed,
and each text is parsed greedily against it: where a window is known from elsewhere, the
match is extended as far as it goes and becomes a factor, else one word is passed over.
The next look-up starts one word further than the last window of the factor, so windows
across a factor's boundary are checked too and none is missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.repeats import by_row_number, identifies_rows, keep_mask, repeated_spans
from voltcast.llm.tables import read_text_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 16


def word_symbols(text: bytes) -> tuple[np.ndarray, bytes, np.ndarray, np.ndarray]:
    words = text.split()
    ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
    return np.array(list(map(zlib.crc32, words)), np.uint32), b" ".join(words), starts, ends


def parse_block(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """For each text of a reference block, which of its windows occur in another text."""
    numbers: dict[bytes, int] = {}
    coded = [np.array([numbers.setdefault(w, len(numbers)) for w in text.split()], np.int32).tobytes()
             for text in texts]
    size = 4 * width
    index: dict[bytes, tuple[int, int]] = {}
    other: dict[bytes, tuple[int, int]] = {}
    for t, code in enumerate(coded):
        for at in range(0, len(code) - size + 1, 4):
            window = code[at:at + size]
            if index.setdefault(window, (t, at)) != (t, at):
                other.setdefault(window, (t, at))
    out = []
    for t, code in enumerate(coded):
        repeated = np.zeros(max(0, len(code) - size + 4) // 4, bool)
        at, last = 0, len(code) - size
        while at <= last:
            window = code[at:at + size]
            if window not in other:
                at += 4
                continue
            source, there = index[window] if index[window] != (t, at) else other[window]
            reference, length = coded[source], size
            while (at + length < len(code)
                   and code[at + length:at + length + 4] == reference[there + length:there + length + 4]):
                length += 4
            repeated[at // 4:(at + length - size) // 4 + 1] = True
            at += length - size + 4
        out.append(repeated)
    return out


def drop_repeated_words(docs: DataFrame, width: int = WINDOW_WORDS, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """``key``, ``kept`` (remaining words joined by a space), ``n_words`` and ``n_removed``.

    A word goes if a window of ``width`` words that covers it also starts anywhere else. Words
    are split at ASCII white space and never changed. Null and empty texts have no words.
    Rows that share a key, or have none, are documents of their own.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    if not identifies_rows(docs):
        return by_row_number(docs, key, lambda rows: drop_repeated_words(rows, width))
    found = repeated_spans(docs, word_symbols, parse_block, width, ANCHOR_WORDS)

    def cut(batches):
        for batch in batches:
            rows = []
            for own, spans, copied in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                          batch.column("spans"), batch.column("copied").to_pylist()):
                words = (own or b"").split()
                kept = keep_mask(len(words), spans.values, copied, width)
                rest = words if kept.all() else [w for w, k in zip(words, kept.tolist()) if k]
                rows.append((b" ".join(rest).decode(), len(words), len(words) - len(rest)))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *map(pa.array, columns, (pa.string(), pa.int64(), pa.int64()))],
                [key, "kept", "n_words", "n_removed"])

    return docs.join(found, "doc", "left").mapInArrow(
        cut, f"`{key}` long, kept string, n_words long, n_removed long")


def dedupe_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur twice."""
    docs = read_text_table(spark, data_dir, "documents")
    return drop_repeated_words(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
