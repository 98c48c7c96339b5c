"""Near-duplicate documents by SimHash fingerprints, compared through pivot distances.

Each distinct fingerprint carries its Hamming distances to a set of reference
fingerprints. By the triangle inequality two fingerprints within ``d`` bits differ by at most
``d`` in every one of these coordinates, so a pair whose largest coordinate difference is
greater is discarded, and only survivors are compared bit by bit.

Pairs are looked for among fingerprints that agree in two of six segments: at most four
differing bits leave at least two segments untouched. A set of fingerprints that agree
there is linked by a spanning forest, never by all its pairs, and a large set is cut into
blocks that are compared two at a time in separate tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.components import connected_components
from voltcast.llm.tables import read_text_table
from voltcast.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
PIVOTS = 24
BLOCK = 4096
_SEED = 42
_SLICE = 1 << 15


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased word shingles, repeats included; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words, len(tokens)) - 1
    digest, spans = xxhash.xxh64_intdigest, zip(starts.tolist(), ends[last:].tolist())
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _SLICE):
        part = np.unpackbits(hashes[at:at + _SLICE].view(np.uint8)).reshape(-1, 64)
        ones += part.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit integer; a null text counts as empty."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", words)
                         for t in texts.cast(pa.large_binary())], pa.int64())

    return hashed(text)


def pivot_codes(count: int = PIVOTS, seed: int = 11) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 64, count, np.uint64, endpoint=False)


def _segment_keys(code: Column, max_bits: int) -> Column:
    """One key for each two of ``max_bits + 2`` segments: near codes share at least one."""
    n = max_bits + 2
    cuts = [64 * i // n for i in range(n + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(cuts)]
    keys = []
    for pair, (i, j) in enumerate(itertools.combinations(range(n), 2)):
        mask = masks[i] | masks[j]
        mask -= (mask >> 63) << 64
        keys.append(F.xxhash64(code.bitwiseAND(F.lit(mask)), F.lit(pair)))
    return F.array(*keys)


def _forest(codes: np.ndarray, table: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all codes within reach of each other, one fewer than codes at most."""
    waiting = np.arange(len(codes))
    while len(waiting):
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            at = frontier.pop()
            possible = waiting
            for pivot in table:
                possible = possible[np.abs(pivot[possible] - pivot[at]) <= max_bits]
                if len(possible) < 64:
                    break
            near = possible[np.bitwise_count(codes[possible] ^ codes[at]) <= max_bits]
            if len(near):
                yield from ((at, other) for other in near.tolist())
                frontier.extend(near.tolist())
                waiting = waiting[~np.isin(waiting, near)]


def _pairs_in_runs(run: np.ndarray, codes: np.ndarray, table: np.ndarray, max_bits: int):
    """Links within each run of equal ``run`` values."""
    left, right = [], []
    starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
    sizes = np.diff(np.r_[starts, len(run)])
    small = np.repeat(sizes <= 16, sizes)
    for step in range(1, 16):
        i = np.flatnonzero((run[step:] == run[:-step]) & small[step:])
        if not len(i):
            break
        for pivot in table:
            i = i[np.abs(pivot[i] - pivot[i + step]) <= max_bits]
        i = i[np.bitwise_count(codes[i] ^ codes[i + step]) <= max_bits]
        left.append(i)
        right.append(i + step)
    for start, size in zip(starts[sizes > 16].tolist(), sizes[sizes > 16].tolist()):
        own = slice(start, start + size)
        found = list(_forest(codes[own], table[:, own], max_bits))
        if found:
            a, b = np.array(found).T
            left.append(a + start)
            right.append(b + start)
    none = np.zeros(0, int)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def link_codes(codes: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the codes joined by steps of ``max_bits`` bits.

    ``codes`` has one row per distinct 64-bit ``code``. Not every near pair gets a link, but
    every near pair is connected.
    """
    pivots = pivot_codes()
    keyed = codes.select("code", F.explode(_segment_keys(F.col("code"), max_bits)).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    slices = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64("code"), slices).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), slices - 1), lambda other: F.xxhash64(
        F.col("key"), F.least(own, other), F.greatest(own, other)))
    grouped = keyed.join(sizes, "key").select("code", F.explode(meetings).alias("run"))
    parts = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def link(batches):
        run, code = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                run = np.concatenate([run, batch.column("run").to_numpy()])
                code = np.concatenate([code, batch.column("code").to_numpy().view(np.uint64)])
                done = int(np.searchsorted(run, run[-1])) if len(run) else 0  # the last may go on
            else:
                done = len(run)
            if not done:
                continue
            ready = code[:done]
            table = np.stack([np.bitwise_count(ready ^ p).astype(np.int8) for p in pivots])
            a, b = _pairs_in_runs(run[:done], ready, table, max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ready[i].view(np.int64)) for i in (a, b)], ["a", "b"])
            run, code = run[done:], code[done:]

    return (grouped.repartition(parts, "run").sortWithinPartitions("run")
            .mapInArrow(link, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``code`` and ``component_id`` (the lowest key reachable) of every document.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are linked. Null and
    empty texts have the fingerprint 0 and are linked like any other.
    """
    hashed = cut_lineage(docs.select(key, fingerprint(F.col(text), words).alias("code")))
    codes = cut_lineage(hashed.groupBy("code").agg(F.min(key).alias("lowest")))
    parts = connected_components(link_codes(codes.select("code"), max_bits))
    member = codes.join(parts.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "component", F.coalesce("component", "code"))
    lowest = member.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return hashed.join(member.join(lowest, "component").select("code", "component_id"), "code").select(
        key, "code", "component_id")


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
