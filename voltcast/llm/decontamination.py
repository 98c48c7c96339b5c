"""Benchmark decontamination: documents that hold a test item, edited or not.

A test item of ``m`` characters may differ from the text in a tenth of them, its error
budget ``k``. It is split into ``k + 1`` pieces; ``k`` errors leave one piece intact, so exact
hits of the pieces (all items at once, one pass over the text) find every place worth
checking. The pieces are leaves of a tree whose halves share the budget: an occurrence
within budget also has a hit piece whose ancestors all keep theirs. Each hit is therefore
checked from its smallest ancestor up to the whole item, by Myers' bit-parallel edit
distance, and a chance hit costs a few characters only.

Texts are compared in lower case with runs of other characters than letters and digits
read as one space.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from voltcast.llm.tables import read_text_table

ERROR_RATE = 0.1
# Shorter items could be edited into common phrases, so they must occur as they are.
MIN_CHARS = 32
# Characters of the test items that one pass over the documents looks for.
PASS_CHARS = 4_000_000
_OTHER = re.compile(r"[\W_]+")


def normalise(text: str) -> str:
    return _OTHER.sub(" ", text.lower()).strip()


class Part:
    """A stretch of a test item with its share of the error budget."""

    __slots__ = ("item", "start", "text", "budget", "parent", "masks")

    def __init__(self, item: int, start: int, text: str, budget: int, parent: Part | None):
        self.item, self.start, self.text, self.budget, self.parent = item, start, text, budget, parent
        self.masks: dict[str, int] | None = None

    def pieces(self) -> Iterable[Part]:
        """The error-free leaves below this part, ``budget + 1`` of them."""
        if self.budget == 0:
            yield self
            return
        left = (self.budget - 1) // 2
        cut = len(self.text) * (left + 1) // (self.budget + 1)
        yield from Part(self.item, self.start, self.text[:cut], left, self).pieces()
        yield from Part(self.item, self.start + cut, self.text[cut:],
                        self.budget - 1 - left, self).pieces()

    def distance(self, text: str) -> int:
        """Fewest edits between this part and any stretch of ``text``."""
        if self.masks is None:
            self.masks = {}
            for i, c in enumerate(self.text):
                self.masks[c] = self.masks.get(c, 0) | 1 << i
        size, masks = len(self.text), self.masks
        every, last = (1 << size) - 1, 1 << size - 1
        up, down, score, best = every, 0, size, size
        for c in text:
            equal = masks.get(c, 0)
            cross = equal | down
            flat = ((equal & up) + up ^ up) | equal
            plus = (down | ~(flat | up)) & every
            minus = up & flat
            if plus & last:
                score += 1
            elif minus & last:
                score -= 1
                if score < best:
                    best = score
            plus <<= 1
            up = (minus << 1 | ~(cross | plus)) & every
            down = plus & cross & every
        return best


class Matcher:
    """Finds a set of test items in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for item, text in items:
            budget = int(len(text) * error_rate) if len(text) >= MIN_CHARS else 0
            for leaf in Part(item, 0, text, budget, None).pieces():
                self.automaton.add_word(leaf.text, [*self.automaton.get(leaf.text, []), leaf])
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Fewest edits by item, for each item that the text holds."""
        found: dict[int, int] = {}
        measured: dict[tuple[int, int], int] = {}
        for end, leaves in self.automaton.iter(text):
            for leaf in leaves:
                if found.get(leaf.item) == 0:
                    continue
                origin = end + 1 - len(leaf.text) - leaf.start
                if leaf.parent is None and len(leaf.text) < MIN_CHARS and (
                        origin > 0 and text[origin - 1] != " " or text[end + 1:end + 2].strip()):
                    continue
                part, distance = leaf, 0
                while part.parent is not None:
                    part = part.parent
                    place = id(part), origin
                    if place not in measured:
                        at = origin + part.start
                        measured[place] = part.distance(
                            text[max(0, at - part.budget):at + len(part.text) + part.budget])
                    distance = measured[place]
                    if distance > part.budget:
                        break
                else:
                    found[leaf.item] = min(distance, found.get(leaf.item, distance))
        return found


def find_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``item_id`` and ``distance`` (edits) for each test item that a document holds.

    ``benchmark`` has ``item_id`` and ``text``. Its items go to the tasks in passes of bounded
    size. Items under ``MIN_CHARS`` characters must occur unchanged, as whole words. Null texts and
    items without an id or a letter match nothing. ``distance`` is that of the closest occurrence.
    """
    item_type = benchmark.schema["item_id"].dataType
    rows = sorted((r.item_id, normalise(r.text)) for r in
                  benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
                  .select("item_id", "text").distinct().toLocalIterator())
    passes, size = [[]], 0
    for item, words in rows:
        if words:
            if size > PASS_CHARS:
                passes.append([])
                size = 0
            passes[-1].append((item, words))
            size += len(words)
    schema = StructType([docs.schema[key], StructField("item_id", item_type),
                         StructField("distance", IntegerType())])

    def search(items):
        def scan(batches):
            matcher = Matcher(items, error_rate) if items else None
            for batch in batches:
                out = []
                for doc, own in zip(*[batch.column(i) for i in (0, 1)]) if matcher else ():
                    if own.is_valid:
                        out += [(doc.as_py(), i, d) for i, d in matcher.find(normalise(own.as_py())).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in out], t) for i, t in enumerate(types)],
                    [key, "item_id", "distance"])
        return scan

    types = [pa_type(f.dataType) for f in schema]
    texts = docs.select(key, text)
    return reduce(DataFrame.unionByName, [texts.mapInArrow(search(p), schema) for p in passes])


def pa_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and the number of edits."""
    return find_contaminated(read_text_table(spark, data_dir, "documents"),
                             read_text_table(spark, data_dir, "benchmark"))
