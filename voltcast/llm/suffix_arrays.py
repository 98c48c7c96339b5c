"""Substring deduplication on bytes by suffix arrays.

A shard's suffix array is built by induced sorting: suffixes are classified as smaller or
larger than their successor, the substrings between leftmost smaller suffixes are sorted
and named, the string of names is sorted recursively, and all other suffixes follow from
those in linear time. Every step works on a whole bucket at once. Common prefixes of
neighbours are computed in text order, where each is at least the one before it less one.
Neighbours with a long enough common prefix are repeated strings.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.repeats import by_row_number, identifies_rows, keep_mask, repeated_spans
from voltcast.llm.tables import read_text_table

WINDOW_BYTES = 200
ANCHOR_BYTES = 32
# Beyond this many names, ranks are doubled instead of going through each bucket.
MAX_BUCKETS = 2048


def _by_doubling(s: np.ndarray) -> np.ndarray:
    """Suffix array of a string with many distinct symbols, by doubling the sorted length."""
    rank, span = s.astype(np.int64), 1
    while True:
        after = np.zeros(len(s), np.int64)
        after[:-span] = rank[span:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        step = np.r_[0, key[order][1:] != key[order][:-1]]
        rank = np.empty(len(s), np.int64)
        rank[order] = np.cumsum(step)
        span *= 2
        if rank[order[-1]] == len(s) - 1 or span >= len(s):
            return order


def _induce(s: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """Sort all suffixes from the order of the leftmost smaller ones."""

    def sweep(buckets: range, start: np.ndarray, wanted: bool, forward: bool) -> list[np.ndarray]:
        waiting: list[list[np.ndarray]] = [[] for _ in range(symbols)]
        done: list[np.ndarray] = [start[:0]] * symbols
        bounds = np.searchsorted(s[start], np.arange(symbols + 1))

        def pass_on(items: np.ndarray, own: int) -> np.ndarray:
            before = items[items > 0] - 1
            before = before[smaller[before] == wanted]
            keys = s[before]
            same = before[keys == own]
            rest, keys = before[keys != own], keys[keys != own]
            order = np.argsort(keys, kind="stable")
            rest, keys = rest[order], keys[order]
            cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else []
            for a, b in zip(cuts, [*cuts[1:], len(keys)]):
                waiting[keys[a]].append(rest[a:b])
            return same

        for c in buckets:
            ready = []
            batch = np.concatenate(waiting[c]) if waiting[c] else start[:0]
            while len(batch):
                ready.append(batch)
                batch = pass_on(batch, c)
            if ready:
                done[c] = np.concatenate(ready)
            seeded = start[bounds[c]:bounds[c + 1]]
            if len(seeded):
                pass_on(seeded if forward else seeded[::-1], c)
        return done

    larger = sweep(range(symbols), seeds, False, True)
    sorted_larger = np.concatenate(larger)
    small = sweep(range(symbols - 1, -1, -1), sorted_larger, True, False)
    return np.concatenate([x for c in range(symbols) for x in (larger[c], small[c][::-1])])


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. The last symbol must be 0 and occur nowhere else."""
    n, symbols = len(s), int(s.max()) + 1
    if symbols > MAX_BUCKETS or n < 64:
        return _by_doubling(s)
    s = s.astype(np.uint16)
    change = np.where(s[:-1] != s[1:], np.arange(n - 1), n)
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = np.r_[s[change] < s[change + 1], True]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    seeds = leftmost[np.argsort(s[leftmost], kind="stable")]
    order = _induce(s, smaller, seeds, symbols)
    if len(order) < n:
        order = np.r_[n - 1, order]

    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]
    length = np.ones(n, np.int64)
    length[leftmost[:-1]] = np.diff(leftmost) + 1
    a, b = order[:-1], order[1:]
    differs = length[a] != length[b]
    open_, offset = np.flatnonzero(~differs), 0
    while len(open_):
        unequal = s[a[open_] + offset] != s[b[open_] + offset]
        differs[open_[unequal]] = True
        offset += 1
        open_ = open_[~unequal & (length[a[open_]] > offset)]
    name = np.zeros(n, np.int64)
    name[order] = np.r_[0, np.cumsum(differs)]
    names = name[leftmost]
    if names.max() + 1 < len(names):
        seeds = leftmost[suffix_array(names)]
    else:
        seeds = order
    order = _induce(s, smaller, seeds, symbols)
    return order if len(order) == n else np.r_[n - 1, order]


def common_prefixes(s: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Common prefix of each suffix with its predecessor in ``order``, by text position."""
    n = len(s)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    # A prefix is one shorter than at the position before, unless the match can't start there.
    at = np.arange(1, n)
    follows = (before[1:] > 0) & (s[at - 1] == s[before[1:] - 1]) & (before[:-1] >= 0)
    start = np.flatnonzero(np.r_[True, ~follows])
    length = np.zeros(len(start), np.int64)
    open_ = np.flatnonzero(before[start] >= 0)
    while len(open_):
        a, b = start[open_] + length[open_], before[start[open_]] + length[open_]
        inside = np.maximum(a, b) < n
        equal = np.zeros(len(open_), bool)
        equal[inside] = s[a[inside]] == s[b[inside]]
        open_ = open_[equal]
        length[open_] += 1
    run = np.cumsum(np.r_[True, ~follows]) - 1
    return np.maximum(length[run] - (np.arange(n) - start[run]), 0)


def shared_windows(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """For each text of a shard, which of its windows occur in another text."""
    joined = np.frombuffer(b"\xff".join(texts), np.uint8).astype(np.int64) + 1
    s = np.r_[joined, 0]
    order = suffix_array(s)
    long = common_prefixes(s, order) >= width
    repeated = long.copy()
    after = order[1:]
    repeated[order[:-1][long[after]]] = True
    starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
    return [repeated[a:a + max(0, len(t) - width + 1)] for a, t in zip(starts.tolist(), texts)]


def byte_symbols(text: bytes) -> tuple[np.ndarray, bytes, np.ndarray, np.ndarray]:
    at = np.arange(len(text) + 1)
    return np.frombuffer(text, np.uint8), text, at[:-1], at[1:]


def drop_repeated_bytes(docs: DataFrame, width: int = WINDOW_BYTES, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """``key``, ``kept`` (remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte of the UTF-8 text goes if a string of ``width`` bytes that covers it also starts
    anywhere else. Matches never cross documents. A cut may fall inside a character, hence
    ``kept`` is binary. Null and empty texts have no bytes. Rows that share a key, or have none,
    are documents of their own.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    if not identifies_rows(docs):
        return by_row_number(docs, key, lambda rows: drop_repeated_bytes(rows, width))
    found = repeated_spans(docs, byte_symbols, shared_windows, width, ANCHOR_BYTES)

    def cut(batches):
        for batch in batches:
            rows = []
            for own, spans, copied in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                          batch.column("spans"), batch.column("copied").to_pylist()):
                data = np.frombuffer(own or b"", np.uint8)
                kept = keep_mask(len(data), spans.values, copied, width)
                rest = data[kept]
                runs = np.count_nonzero(np.diff(np.r_[1, kept.view(np.int8)]) == -1)
                rows.append((rest.tobytes(), len(data), len(data) - len(rest), runs))
            columns = zip(*rows) if rows else ((), (), (), ())
            types = pa.binary(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *map(pa.array, columns, types)],
                                             [key, "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.join(found, "doc", "left").mapInArrow(
        cut, f"`{key}` long, kept binary, n_bytes long, n_removed long, n_spans long")


def dedupe_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    docs = read_text_table(spark, data_dir, "documents")
    return drop_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
