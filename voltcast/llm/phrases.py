"""Phrases whose words occur together far more often than apart.

Phrases grow word by word. A phrase can only be frequent if the phrases without its last and
without its first word are, so the frequent ones found so far form a trie that every task gets.
NumPy moves the states of all text positions through it at once, one word at a time, and counts
the next words of those that arrive. The counts of all tasks are summed.

Words and trie are sent in parts of bounded size; more parts mean more passes over the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.llm.tables import read_text_table
from voltcast.session import cut_lineage, new_run_path

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
UNKNOWN = "und"
# Most words, and most phrases, that are sent to every task at a time.
MAX_SENT = 2_000_000
_FLUSH = 1 << 22
# Codes that are stored and read as one piece.
_PIECE = 1 << 18

# UTF-8 has no byte 0xff; it marks the end of a piece, over which no phrase reaches.
_END = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r",
                         b"abcdefghijklmnopqrstuvwxyz " + _END * 10)


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased words of a text, with a marker wherever a piece ends."""
    return text.translate(_PLAIN).replace(_END, b" " + _END + b" ").split(b" ")


class Trie:
    """Transitions from (state, word) to a state as a double array.

    The children of a state lie at its base plus their words' codes. ``owner`` tells whose
    child a slot is. State 0 is dead, and slot 0 stays free.
    """

    def __init__(self, parent: np.ndarray, word: np.ndarray, child: np.ndarray):
        order = np.lexsort((word, parent))
        parent, word, child = parent[order], word[order], child[order]
        states, first, size = np.unique(parent, return_index=True, return_counts=True)
        self.base = np.zeros(int(child.max(initial=0)) + 1, np.int64)
        reach = int(word.max(initial=0)) + 2
        free = np.ones(2 * len(word) + 2 * reach, bool)
        free[0] = False
        at = 0
        for i in np.argsort(-size, kind="stable")[:np.count_nonzero(size > 1)]:
            own = word[first[i]:first[i] + size[i]]
            while True:
                if at + 64 + reach >= len(free):
                    free = np.r_[free, np.ones(len(free) + 64, bool)]
                fits = free[np.arange(at, at + 64)[:, None] + own].all(axis=1)
                if fits.any():
                    break
                at += 64
            at += int(fits.argmax())
            free[at + own] = False
            self.base[states[i]] = at
        single = size == 1
        slots = np.flatnonzero(free)[:np.count_nonzero(single)]
        self.base[states[single]] = slots - word[first[single]]
        target = self.base[parent] + word
        last = int(target.max(initial=0)) + 2
        self.owner, self.child = np.zeros(last, np.int32), np.zeros(last, np.int32)
        self.owner[target], self.child[target] = parent, child

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        slot = np.clip(self.base[np.where(states < len(self.base), states, 0)] + words, 0, len(self.owner) - 1)
        return np.where((self.owner[slot] == states) & (words > 0), self.child[slot], 0)


def _numbered(rows: DataFrame, start: int) -> DataFrame:
    """Add ``id``, gapless from ``start`` in the order of the rows, without one task for all."""
    rows = cut_lineage(rows).withColumn("_at", F.monotonically_increasing_id())
    sizes = sorted(map(tuple, rows.groupBy(F.shiftright("_at", 33).alias("part")).count().collect()))
    offsets = accumulate([start, *[n for _, n in sizes]])
    first = F.create_map(*[F.lit(x) for (part, _), at in zip(sizes, offsets) for x in (part, at)]) \
        if sizes else F.create_map(F.lit(0).cast("long"), F.lit(start).cast("long"))
    nth = F.col("_at").bitwiseAND((1 << 33) - 1)
    return rows.withColumn("id", (F.element_at(first, F.shiftright("_at", 33)) + nth).cast("int")).drop("_at")


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
        yield lang, split_words(text.as_py() or b"")


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each language; a row without a word has their total number."""
    names = ["lang", "word", "n"]

    def rows(counts):
        for lang, own in counts.items():
            own.pop(b"", None)
            own.pop(_END, None)
            words = pa.array([*own, None], pa.binary()).cast(pa.string())
            n = pa.array([*own.values(), own.total()], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), words, n], names)
        counts.clear()

    counts: dict[str, Counter] = {}
    for batch in batches:
        for lang, words in _texts(batch):
            counts.setdefault(lang, Counter()).update(words)
        if sum(map(len, counts.values())) > _FLUSH:
            yield from rows(counts)
    yield from rows(counts)


def _encoder(codes: dict[str, dict[bytes, int]], keep_text: bool):
    """Replace known words by their codes; several texts make one row, parted by a zero."""
    names = ["lang", "text", "codes"] if keep_text else ["codes"]

    def encode(batches):
        for batch in batches:
            before = batch.column("codes").to_pylist() if "codes" in batch.schema.names else None
            pieces, parts, size = [], [], 0
            for nth, (lang, words) in enumerate(_texts(batch)):
                known = codes.get(lang, {})
                own = np.fromiter((known.get(w, 0) for w in words if w), np.int32)
                if before:
                    own = np.maximum(own, np.frombuffer(before[nth], np.int32))
                if keep_text:
                    pieces.append(own.tobytes())
                    continue
                parts += [own, np.zeros(1, np.int32)]
                size += len(own)
                if size > _PIECE:
                    pieces.append(np.concatenate(parts).tobytes())
                    parts, size = [], 0
            if parts:
                pieces.append(np.concatenate(parts).tobytes())
            kept = [batch.column("lang"), batch.column("text")] if keep_text else []
            yield pa.RecordBatch.from_arrays([*kept, pa.array(pieces, pa.binary())], names)
    return encode


def _encode(docs: DataFrame, words: DataFrame, n_words: int, max_sent: int) -> DataFrame:
    """The corpus as codes of its frequent words (``id`` in ``words``), written once."""
    spark, parts = docs.sparkSession, -(-n_words // max_sent) or 1
    for part in range(parts):
        codes: dict[str, dict[bytes, int]] = {}
        for row in words.where(F.col("id") % parts == part).select("lang", "phrase", "id").toLocalIterator():
            codes.setdefault(row.lang, {})[row.phrase.encode()] = row.id
        more = part < parts - 1
        schema = "lang string, text string, codes binary" if more else "codes binary"
        path = new_run_path(spark, "phrase_codes")
        sent = spark.sparkContext.broadcast(codes)
        docs.mapInArrow(lambda b, sent=sent, more=more: _encoder(sent.value, more)(b), schema).write.parquet(path)
        sent.destroy()
        docs = spark.read.parquet(path)
    return docs


def _extensions(length: int, group: int, groups: int, trie):
    """Count the next word after each known phrase of ``length`` - 1 words.

    A position counts only if the phrase that starts one word later is known too. Phrases of
    other groups aren't in this trie and count as known there.
    """
    def count(batches):
        waiting, size = [], 0

        def rows():
            keys, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array((keys >> 32).astype(np.int32)), pa.array((keys & 0xFFFFFFFF).astype(np.int32)),
                 pa.array(n)], ["parent", "word", "n"])

        for batch in batches:
            for piece in batch.column("codes"):
                codes = np.frombuffer(piece.as_buffer(), np.int32)
                padded = np.r_[codes, np.zeros(length, np.int32)]
                states = codes
                if length > 2:
                    states = np.where(codes % groups == group, codes, 0)
                    for i in range(1, length - 1):
                        states = trie.value.step(states, padded[i:i + len(codes)])
                later = np.r_[states[1:], 0] > 0
                if groups > 1 and length > 2:
                    later |= padded[1:len(codes) + 1] % groups != group
                last = padded[length - 1:length - 1 + len(codes)]
                at = np.flatnonzero((states > 0) & later & (last > 0))
                waiting.append(states[at].astype(np.int64) << 32 | last[at])
                size += len(at)
                if size > _FLUSH:
                    yield rows()
                    size = 0
        if waiting:
            yield rows()
    return count


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                     max_sent: int = MAX_SENT) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``length``, ``phrase`` and ``n`` of all phrases with ``min_count`` occurrences, and
    ``lang`` with the ``total`` number of its words.

    ``docs`` has ``lang`` and ``text``; a null language is ``und``, a null text empty. Words are
    parted by spaces and tabs, in lower case. No phrase reaches over a line or punctuation mark.
    Overlapping occurrences count, as do repeated rows. An empty table has no phrases.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    counted = cut_lineage(
        docs.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word")
        .agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | F.col("word").isNull()))
    totals = counted.where("word IS NULL").select("lang", F.col("n").alias("total"))
    # Frequent words get the low codes, which keeps the trie dense.
    words = _numbered(counted.where("word IS NOT NULL").orderBy(F.desc("n"), "lang", "word"), 1)
    level = cut_lineage(words.select("id", "lang", F.col("word").alias("phrase"), "n", F.lit(1).alias("length"),
                                     F.col("id").alias("first"), F.lit(0).alias("parent"),
                                     F.col("id").alias("word")))
    size = known = level.count()
    found, words = level, level.select(F.col("id").alias("word"), F.col("phrase").alias("next"))
    corpus = _encode(docs, level, size, max_sent) if size else None
    for length in range(2, max_words + 1):
        if not size:
            break
        groups = -(-known // max_sent)
        pairs = None
        for group in range(groups if length > 2 else 1):
            trie = None
            if length > 2:
                links = found.where((F.col("length") > 1) & (F.col("first") % groups == group)).select(
                    "parent", "word", "id").toPandas()
                trie = spark.sparkContext.broadcast(Trie(*(links[c].to_numpy(np.int64) for c in links)))
            part = corpus.mapInArrow(_extensions(length, group, groups, trie), "parent int, word int, n long")
            pairs = part if pairs is None else pairs.unionByName(part)
        frequent = (pairs.groupBy("parent", "word").agg(F.sum("n").alias("n"))
                    .where(F.col("n") >= min_count))
        before = level.select(F.col("id").alias("parent"), "lang", "phrase", "first")
        level = cut_lineage(
            _numbered(frequent, known + 1).join(before, "parent").join(words, "word")
            .select("id", "lang", F.concat_ws(" ", "phrase", "next").alias("phrase"), "n",
                    F.lit(length).alias("length"), "first", "parent", "word"))
        size = level.count()
        known += size
        found = found.unionByName(level)
    return found.select("lang", "length", "phrase", "n"), totals


def _wide(column: str) -> Column:
    return F.col(column).cast("decimal(38,0)")


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 max_sent: int = MAX_SENT) -> DataFrame:
    """The ``top`` phrases of each language by how much oftener they occur than chance.

    A phrase of ``a`` occurrences is cut where it holds together least: into parts of ``l`` and
    ``r`` occurrences with the lowest ``score``, the whole part of 1000 * a * n / (l * r), where
    ``n`` is the number of words of the language. A phrase that never occurs outside a longer
    one is left out. Ties go to the more frequent phrase, then to the first by its bytes.
    """
    phrases, totals = frequent_phrases(docs, min_count, max_words, max_sent)
    part = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    cuts = phrases.where("length > 1").select(
        "lang", "phrase", "length", F.col("n").alias("a"),
        F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"),
                             "rest": F.expr("substring_index(phrase, ' ', cut - length)")})
    cuts = cut_lineage(
        cuts.join(part.withColumnsRenamed({"part": "first", "part_n": "l"}), ["lang", "first"])
        .join(part.withColumnsRenamed({"part": "rest", "part_n": "r"}), ["lang", "rest"]))
    inside = cuts.where("cut = length - 1 AND l = a").select("lang", F.col("first").alias("phrase")).unionByName(
        cuts.where("cut = 1 AND r = a").select("lang", F.col("rest").alias("phrase")))
    score = F.call_function("div", 1000 * _wide("a") * _wide("total"), _wide("l") * _wide("r"))
    scored = (cuts.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase")
              .agg(F.min(F.struct("score", "cut", "a", "l", "r", F.col("total").alias("n"))).alias("best"))
              .join(inside, ["lang", "phrase"], "left_anti").select("lang", "phrase", "best.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(read_text_table(spark, data_dir, "documents"))
