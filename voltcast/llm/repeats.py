"""Finding every window of symbols that occurs more than once in a corpus.

Each window of ``width`` symbols is represented by its anchor: the run of ``gram`` symbols
with the lowest hash inside it. Equal windows have equal anchors, so only windows whose
anchor recurs can recur. The stretch of text that one anchor occurrence stands for (its
context) goes to the task that resolves this anchor, which sees all rivals of a window
and no other text. Contexts that are equal throughout are settled by that; where they
differ, a resolver finds the windows that they share.

A text that other documents repeat in full is resolved through its first copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.session import cut_lineage

_SLAB = 1 << 22
_POSITION = np.uint64(2 * _SLAB - 1)
# Contexts that are resolved together, in bytes.
SHARD_BYTES = 4 << 20
# Number of the most frequent anchors that every task is told. Any other anchor has at most a
# thousandth of all occurrences.
COMMON_ANCHORS = 1000

# Splits a text into its symbols: a number for each, and the bounds of each in the bytes
# that a context is cut from.
Symbols = Callable[[bytes], tuple[np.ndarray, bytes, np.ndarray, np.ndarray]]
# Tells for each context which of its windows occur in another one.
Resolver = Callable[[Sequence[bytes], int], list[np.ndarray]]


def _gram_hashes(symbols: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` symbols (a power of two) from each position on."""
    with np.errstate(over="ignore"):
        h = (symbols.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
        factor, span = np.uint64(0x94D049BB133111EB), 1
        while span < gram:
            h = h[:-span] * factor + h[span:]
            factor, span = factor * factor, span * 2
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
    return h


def anchors(symbols: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each run with one anchor."""
    out = []
    for slab in range(0, max(0, len(symbols) - width + 1), _SLAB):
        hashes = _gram_hashes(symbols[slab:slab + _SLAB + width - 1], gram)
        low = hashes & ~_POSITION | np.arange(len(hashes), dtype=np.uint64)
        size, grams = 1, width - gram + 1
        while size * 2 <= grams:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        if rest := grams - size:
            low = np.minimum(low[:-rest], low[rest:])
        at = (low & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        out.append((hashes[at[first]].view(np.int64), first + slab, np.diff(np.r_[first, len(at)])))
    if not out:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*out))


def identifies_rows(docs: DataFrame) -> bool:
    """Whether ``doc`` is a 64-bit integer that no row lacks and no two rows share."""
    if dict(docs.dtypes)["doc"] != "bigint":
        return False
    return docs.groupBy("doc").count().where("count > 1 OR doc IS NULL").isEmpty()


def by_row_number(docs: DataFrame, key: str, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on rows that ``doc`` can't tell apart, with a number in its place; ``key`` in the result."""
    rows = cut_lineage(docs.withColumn("doc_id", F.monotonically_increasing_id()))
    done = work(rows.select("doc_id", "text"))
    return done.join(rows.select("doc_id", F.col("doc").alias("_doc")), "doc_id").select(
        F.col("_doc").alias(key), *done.columns[1:])


def repeated_spans(docs: DataFrame, symbols: Symbols, resolve: Resolver, width: int, gram: int) -> DataFrame:
    """``doc``, ``spans`` (symbol ranges covered by repeated windows) and ``copied``.

    ``docs`` has unique ``doc`` and ``text``. ``copied`` marks a text that several documents have:
    all of it is repeated where it is long enough for a window. Only documents with one
    or the other are returned.
    """
    digest = F.struct(F.xxhash64("text"), F.xxhash64(F.lit(width), "text"), F.octet_length("text"))
    known = docs.where("text IS NOT NULL").select("doc", digest.alias("digest"))
    copies = known.groupBy("digest").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n"))
    copied = known.join(copies.where("n > 1"), "digest").select(
        "doc", (F.col("doc") != F.col("first")).alias("later"))
    copied = cut_lineage(copied)

    def list_anchors(batches):
        for batch in batches:
            found = []
            for doc, text in zip(batch.column("doc"), batch.column("text").cast(pa.binary()).to_pylist()):
                hashes, first, count = anchors(symbols(text or b"")[0], width, gram)
                if len(hashes):
                    found.append((np.full(len(hashes), doc.as_py()), hashes, first, count))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["doc", "anchor", "first", "n"])

    listed = docs.mapInArrow(list_anchors, "doc long, anchor long, first long, n long").select(
        "doc", "anchor", F.col("first").cast("int").alias("first"), F.col("n").cast("int").alias("n"))
    recurring = cut_lineage(
        listed.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1"))
    # A few anchors may hold most occurrences. Every task knows those, so that they can be dealt
    # out evenly instead of by anchor.
    common = recurring.orderBy(F.desc("times"), "anchor").limit(COMMON_ANCHORS).select(
        F.col("anchor").alias("common"))
    dealt = listed.join(F.broadcast(common), F.col("anchor") == F.col("common"), "left").select(
        "doc", "first", "n", "common",
        F.when(F.col("common").isNull(), F.col("anchor")).otherwise(F.xxhash64("doc", "first")).alias("key"))
    known = recurring.select(F.col("anchor").alias("key"), F.lit(True).alias("recurs"))
    wanted = (dealt.join(known, "key", "left").where("recurs OR common IS NOT NULL")
              .withColumn("anchor", F.coalesce("common", "key")).groupBy("doc")
              .agg(F.collect_list(F.struct("anchor", "first", "n")).alias("wanted"))
              .join(copied.where("later").select("doc"), "doc", "left_anti"))

    def cut_contexts(batches):
        sent: set[bytes] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part, rows = batch.slice(at, 100), []
                part = part.filter(part.column("wanted").is_valid())
                for doc, text, own in zip(part.column("doc").to_pylist(),
                                          part.column("text").cast(pa.binary()).to_pylist(),
                                          part.column("wanted")):
                    _, data, starts, ends = symbols(text)
                    fields = [own.values.field(i).to_numpy() for i in range(3)]
                    lefts = starts[fields[1]].tolist()
                    rights = ends[fields[1] + fields[2] + width - 2].tolist()
                    for anchor, first, n, a, b in zip(*(f.tolist() for f in fields), lefts, rights):
                        context = data[a:b]
                        name = xxhash.xxh3_128_digest(context)
                        if len(sent) > 200_000:
                            sent.clear()
                        rows.append((anchor, name, doc, first, n, None if name in sent else context))
                        sent.add(name)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int32(),
                                     pa.binary()))], ["anchor", "name", "doc", "first", "n", "context"])

    # A left join, like the one that cuts the spans out later: both read one shuffle of the texts.
    contexts = docs.join(wanted, "doc", "left").mapInArrow(
        cut_contexts, "anchor long, name binary, doc long, first int, n int, context binary")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def settle(batches):
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                size += batch.nbytes
                if size < SHARD_BYTES:
                    continue
            if not held:
                return
            table = pa.Table.from_batches(held).combine_chunks()
            anchor = table.column("anchor").to_numpy()
            done = len(anchor) if batch is None else int(np.searchsorted(anchor, anchor[-1]))
            if done:
                yield from _settle(table.slice(0, done), resolve, width)
            held = table.slice(done).to_batches()
            size = 0 if done else size // 2

    spans = (contexts.repartition(parts, "anchor").sortWithinPartitions("anchor")
             .mapInArrow(settle, "doc long, start int, end int").groupBy("doc")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return spans.join(copied.select("doc", F.lit(True).alias("copied")), "doc", "full").select(
        "doc", "spans", F.coalesce("copied", F.lit(False)).alias("copied"))


def _settle(table: pa.Table, resolve: Resolver, width: int):
    """Symbol ranges of the repeated windows among the contexts of whole anchors."""
    names, anchor = table.column("name").to_pylist(), table.column("anchor").to_numpy()
    times: dict[bytes, int] = {}
    for name in names:
        times[name] = times.get(name, 0) + 1
    text = {name: own for name, own in zip(names, table.column("context").to_pylist()) if own is not None}
    rivals: dict[int, set[bytes]] = {}
    for own, name in zip(anchor.tolist(), names):
        rivals.setdefault(own, set()).add(name)
    mixed = sorted({name for group in rivals.values() if len(group) > 1 for name in group})
    shared = dict(zip(mixed, resolve([text[name] for name in mixed], width))) if mixed else {}
    out = []
    for name, doc, first, n in zip(names, *(table.column(c).to_pylist() for c in ("doc", "first", "n"))):
        if times[name] > 1:
            out.append((doc, first, first + n + width - 1))
        elif name in shared:
            edge = np.flatnonzero(np.diff(np.r_[0, shared[name][:n].view(np.int8), 0]))
            out += [(doc, first + a, first + b + width - 1)
                    for a, b in zip(edge[::2].tolist(), edge[1::2].tolist())]
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*out), (pa.int64(), pa.int32(), pa.int32()))], ["doc", "start", "end"])


def keep_mask(length: int, spans, copied: bool, width: int) -> np.ndarray:
    """Which of a text's symbols no repeated window covers."""
    if copied and length >= width:
        return np.zeros(length, bool)
    change = np.zeros(length + 1, np.int64)
    if spans is not None and len(spans):
        starts, ends = (spans.field(i).to_numpy() for i in (0, 1))
        np.add.at(change, starts, 1)
        np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) == 0
