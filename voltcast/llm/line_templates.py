"""Line deduplication by templates from a fixed-depth parse tree.

A line is led down a tree by its number of words and its leading words, where a word with a
digit counts as a wildcard. Among the lines of one leaf, a word that recurs at its position
is part of the template and any other is a variable field. Templates that recur across
documents are boilerplate: notices, navigation, licences, generated messages.

Lines also recur because whole documents were copied, and those must not lose their text in
every copy. So equal texts count as one document, and a template is boilerplate only if it
recurs across documents that are mostly text of their own. It is then dropped everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.tables import read_text_table
from voltcast.session import cut_lineage

LEADING_WORDS = 3
MIN_DOCUMENTS = 5
# Share of a line's words that its template must fix.
MIN_FIXED = 0.6
# Documents in which recurring lines hold a larger share of the words are taken for copies.
MAX_RECURRING = 0.5
WILDCARD = "<*>"


def _masked(words: Column) -> Column:
    return F.transform(words, lambda w: F.when(w.rlike("[0-9]"), WILDCARD).otherwise(w))


def _n_words(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, " \n", "")) + 1


def _copy(text: str) -> Column:
    return F.xxhash64(F.col(text))


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """Lines that aren't blank: hash and words of the text, line number, line, leaf of the tree."""
    line = F.trim(F.col("line"), F.lit(" \t\r"))
    head = F.array_join(_masked(F.split(F.substring_index("line", " ", LEADING_WORDS), " ")), " ")
    return (docs.where(F.col(text).isNotNull())
            .select(_copy(text).alias("copy"), _n_words(F.col(text)).alias("total"),
                    F.split(text, "\n").alias("lines"))
            .select("copy", "total", F.posexplode("lines").alias("at", "line"))
            .withColumn("line", line).where("line <> ''")
            .withColumn("leaf", F.xxhash64(_n_words(F.col("line")), head)))


def _in_documents(rows: DataFrame, what: str, least: int) -> DataFrame:
    """Values of column ``what`` that ``least`` different texts or more hold."""
    return (rows.select(what, "copy").distinct().groupBy(what).count()
            .where(F.col("count") >= least).select(what))


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                    text: str = "text") -> DataFrame:
    """For each text with boilerplate: ``copy`` (its hash) and ``at``, the line numbers from 0."""
    lines = _lines(docs, text)
    lines = cut_lineage(lines.join(_in_documents(lines, "leaf", min_documents), "leaf", "left_semi"))

    # Words are counted once per variant of a line, weighted by its documents.
    variants = (lines.select("leaf", "line", "copy").distinct().groupBy("leaf", "line").count()
                .withColumn("variant", F.xxhash64("leaf", "line")))
    words = variants.select("leaf", "variant", "count",
                            F.posexplode(_masked(F.split("line", " "))).alias("pos", "word"))
    fixed = (words.groupBy("leaf", "pos", "word").agg(F.sum("count").alias("documents"))
             .where((F.col("documents") >= min_documents) & (F.col("word") != WILDCARD))
             .select("leaf", "pos", "word", F.lit(True).alias("fixed")))
    field = F.when(F.col("fixed"), F.xxhash64("pos", "word")).otherwise(F.xxhash64("pos"))
    templates = (words.join(fixed, ["leaf", "pos", "word"], "left").groupBy("leaf", "variant")
                 .agg(F.bit_xor(field).alias("fields"), F.count("fixed").alias("n_fixed"),
                      F.count(F.lit(1)).alias("n"))
                 .where(F.col("n_fixed") >= MIN_FIXED * F.col("n"))
                 .select("variant", "n", F.xxhash64("leaf", "fields").alias("template")))
    matched = (lines.select("copy", "total", "at", F.xxhash64("leaf", "line").alias("variant"))
               .join(templates, "variant").drop("variant"))
    recurring = matched.join(_in_documents(matched, "template", min_documents), "template", "left_semi")

    texts = cut_lineage(recurring.groupBy("copy", "total").agg(
        F.collect_set(F.struct("at", "n", "template")).alias("lines")))
    share = F.aggregate("lines", F.lit(0).cast("long"), lambda sum_, line: sum_ + line["n"]) / F.col("total")
    own = texts.where(share <= MAX_RECURRING).select("copy", F.explode("lines.template").alias("template"))
    return (texts.select("copy", F.inline("lines"))
            .join(_in_documents(own, "template", min_documents), "template", "left_semi")
            .groupBy("copy").agg(F.array_sort(F.collect_set("at")).alias("at")))


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """Remove recurring lines from the texts and add ``n_dropped``, the number of lines removed.

    All rows and other columns are kept, whatever their names; a column named ``n_dropped`` is
    replaced. Null texts stay null, and blank lines stay. Rows that share a key, or have none, are
    documents of their own. A text of boilerplate alone becomes empty. An empty table gives an
    empty one.
    """
    docs = docs.drop("n_dropped")
    # Joined by key as well as by text, so that the copies of one text are spread over tasks.
    found = (docs.select(F.col(key).alias("doc"), _copy(text).alias("copy")).distinct()
             .join(recurring_lines(docs, min_documents, text), "copy"))
    whole, at = F.col(f"docs.`{text}`"), F.col("found.at")
    lines = F.split(whole, "\n")
    bounds = F.concat(F.array(F.lit(-1)), at, F.array(F.size(lines)))
    kept = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(at) + 1),
        lambda i: F.slice(lines, F.element_at(bounds, i) + 2, F.greatest(
            F.element_at(bounds, i + 1) - F.element_at(bounds, i) - 1, F.lit(0)))))
    cleaned = F.when(at.isNotNull(), F.array_join(kept, "\n")).otherwise(whole)
    same = F.col(f"docs.`{key}`").eqNullSafe(F.col("found.doc")) & (F.xxhash64(whole) == F.col("found.copy"))
    return docs.alias("docs").join(found.alias("found"), same, "left").select(
        *[cleaned.alias(c) if c == text else F.col(f"docs.`{c}`") for c in docs.columns],
        F.coalesce(F.size(at), F.lit(0)).alias("n_dropped"))


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "n_dropped", "text")
