"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into four segments, and a table per segment finds the codes whose segment
differs in ``r`` bits or fewer. Once all four were searched to radius ``r``, every code within
``4 * (r + 1) - 1`` bits is known. The radius grows until the k-th verified distance is
within that bound, so the answer is exact without looking at every code.

Query codes and index codes meet in blocks of bounded size, each pair of blocks in its own
task, and the best of every block are merged. Codes that many rows share are searched for
once, and are listed with as many of their rows as an answer can hold.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.llm.tables import read_text_table
from voltcast.session import cut_lineage

SEGMENTS, SEGMENT_BITS = 4, 16
INDEX_BLOCK = 1_000_000
QUERY_BLOCK = 256


def sign_code(vector: Column, size: int = 64) -> Column:
    """Bit ``i`` is set where component ``i`` is positive; missing components count as 0."""
    code = F.lit(0).cast("long")
    for i in range(size):
        bit = (1 << i) - (1 << 64 if i == 63 else 0)
        code = code + F.when(F.get(vector, F.lit(i)) > 0, F.lit(bit).cast("long")).otherwise(
            F.lit(0).cast("long"))
    return code


def _flips() -> list[np.ndarray]:
    """Masks of a segment by the number of bits that they flip."""
    masks = np.arange(1 << SEGMENT_BITS, dtype=np.uint32)
    ones = np.bitwise_count(masks)
    return [masks[ones == r] for r in range(SEGMENT_BITS + 1)]


class SegmentIndex:
    """Tables of all codes by the value of each segment."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.flips, self.tables = codes, _flips(), []
        for i in range(SEGMENTS):
            value = self._segment(codes, i)
            order = np.argsort(value, kind="stable")
            first = np.searchsorted(value[order], np.arange((1 << SEGMENT_BITS) + 1))
            self.tables.append((order, first))

    @staticmethod
    def _segment(codes, i: int):
        return codes >> np.uint64(SEGMENT_BITS * i) & np.uint64((1 << SEGMENT_BITS) - 1)

    def nearest(self, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes up to the distance of the k-th nearest."""
        found = np.zeros(len(self.codes), bool)
        for radius, flips in enumerate(self.flips):
            for i, (order, first) in enumerate(self.tables):
                values = flips ^ np.uint32(self._segment(code, i))
                starts, sizes = first[values], first[values + 1] - first[values]
                held = sizes > 0
                starts, sizes = starts[held], sizes[held]
                at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
                found[order[at]] = True
            near = np.flatnonzero(found)
            distance = np.bitwise_count(self.codes[near] ^ code)
            covered = SEGMENTS * (radius + 1) - 1
            if len(near) == len(self.codes) or np.count_nonzero(distance <= covered) >= k:
                break
        if len(near) > k:
            kept = distance <= np.partition(distance, k - 1)[k - 1]
            near, distance = near[kept], distance[kept]
        return near, distance


def nearest_codes(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``index`` for each row of ``queries``, by Hamming distance.

    Both have an integer ``id`` and a 64-bit ``code``; rows with a null in either are left out.
    A row isn't its own neighbour. Equal distances go to the lower id. Returns ``query_id``,
    ``neighbour_id``, ``distance`` and ``rank`` from 1, fewer than ``k`` rows where the index
    is smaller.
    """
    index = index.select("id", "code").dropna().distinct()
    queries = queries.select("id", "code").dropna().distinct()
    # No answer holds more than k rows of one code, and one more if it holds the query itself.
    nth = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    rows = cut_lineage(index.withColumn("nth", nth).where(F.col("nth") <= k + 1).drop("nth"))
    codes = rows.select("code").distinct()
    asked = cut_lineage(queries.select("code").distinct())
    index_blocks = max(1, math.ceil(codes.count() / INDEX_BLOCK))
    query_blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))

    def dealt(own: DataFrame, blocks: int, others: int, cell) -> DataFrame:
        block = F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int")
        return own.select("code", block.alias("own"), F.explode(
            F.sequence(F.lit(0), F.lit(others - 1))).alias("other")).select("code", cell.alias("cell"))

    left = dealt(asked, query_blocks, index_blocks, F.col("own") * index_blocks + F.col("other"))
    right = dealt(codes, index_blocks, query_blocks, F.col("other") * index_blocks + F.col("own"))

    def search(_, wanted: pa.Table, block: pa.Table) -> pa.Table:
        query, near, distance = [], [], []
        if wanted.num_rows and block.num_rows:
            known = SegmentIndex(block.column("code").to_numpy().view(np.uint64))
            for code in wanted.column("code").to_numpy().view(np.uint64):
                at, d = known.nearest(code, k + 1)
                # Codes beyond the k-th can't matter: each stands for a row at least.
                query.append(np.full(len(at), code))
                near.append(known.codes[at])
                distance.append(d)
        none = np.zeros(0, np.uint64)
        return pa.table({"asked": np.concatenate([none, *query]).view(np.int64),
                         "code": np.concatenate([none, *near]).view(np.int64),
                         "distance": np.concatenate([none, *distance]).astype(np.int32)})

    found = left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(
        search, "asked long, code long, distance int")
    # Answers per query code first: rows that share a code share them.
    best = F.row_number().over(Window.partitionBy("asked").orderBy("distance", "neighbour_id"))
    answers = (found.join(rows.withColumnRenamed("id", "neighbour_id"), "code")
               .withColumn("nth", best).where(F.col("nth") <= k + 1)
               .select(F.col("asked").alias("code"), "neighbour_id", "distance"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return (queries.withColumnRenamed("id", "query_id").join(answers, "code")
            .where("query_id <> neighbour_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "neighbour_id", "distance", "rank"))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Nearest neighbours of every fiftieth vector among all vectors, by their sign codes."""
    codes = read_text_table(spark, data_dir, "embeddings").where("embedding IS NOT NULL").select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where("id % 50 = 0"), k)
