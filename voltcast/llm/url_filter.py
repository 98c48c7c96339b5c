"""URL filter: a blocked Bloom filter passes possible hits to an exact join with the rules.

A rule lists a host and a path. It fits the host with all its subdomains where the
URL's path starts with the rule's path, and the longest fitting rule decides. Each URL
therefore has one candidate key per shape (number of host labels, path length) that
occurs among the rules. The filter holds one 64-bit word per block, so a lookup reads one
word. Its size is a parameter and doesn't grow with the rules: a fuller filter passes
more candidates, and the exact join removes every false one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.tables import ascii_lower, read_text_table

# (host and path, verdict) of the shipped rule list.
DEFAULT_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
FILTER_WORDS = 4096
_BITS_PER_KEY = 4

JUDGE_PAGES_SQL = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
urls AS (
    SELECT page_id, CASE WHEN instr(url, '://') > 0
                         THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
    FROM pages),
parts AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM urls),
ranked AS (
    SELECT p.*, r.host || r.path AS rule, r.verdict,
           row_number() OVER (PARTITION BY page_id
                              ORDER BY length(r.host || r.path) DESC NULLS LAST) AS n
    FROM parts p LEFT JOIN rules r
      ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path))
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM ranked WHERE n = 1
"""


def url_host(url: Column) -> Column:
    """Lower-case host after the first ``://``; empty for null or a text without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path up to ``?`` or ``#``; empty for null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def parse_rules(rules: DataFrame) -> DataFrame:
    """Split ``rule`` (like ``example.net/en/``) and keep its verdict; null rules are dropped.

    A rule listed with both verdicts allows.
    """
    rule = F.trim("rule")
    cut = F.when(F.instr(rule, "/") > 0, F.instr(rule, "/") - 1).otherwise(F.length(rule))
    return (rules.where("rule IS NOT NULL AND verdict IN ('allow', 'block')")
            .select(ascii_lower(F.substring(rule, F.lit(1), cut)).alias("host"),
                    F.substring(rule, cut + 1, F.length(rule)).alias("path"),
                    (F.col("verdict") == "allow").alias("allows"))
            .groupBy("host", "path").agg(F.max("allows").alias("allows"))
            .withColumn("key", F.concat("host", "path")))


def _block(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int")


def _mask(key: Column) -> Column:
    """The bits that a key sets in its word, six bits of a second hash for each."""
    h = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit = F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def build_filter(rules: DataFrame, words: int = FILTER_WORDS) -> DataFrame:
    """One row with ``words``: the filter as an array of ``words`` 64-bit integers."""
    blocks = rules.groupBy(_block(F.col("key"), words).alias("i")).agg(
        F.bit_or(_mask(F.col("key"))).alias("bits"))
    every = rules.sparkSession.range(words).select(F.col("id").cast("int").alias("i"))
    filled = every.join(blocks, "i", "left").select("i", F.coalesce("bits", F.lit(0)).alias("bits"))
    return filled.agg(F.sort_array(F.collect_list(F.struct("i", "bits"))).alias("w")).select(
        F.col("w.bits").alias("words"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               words: int = FILTER_WORDS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``pages``.

    ``rules`` has ``rule`` and ``verdict`` (allow or block). Columns of those four names in
    ``pages`` are replaced; repeated rows stay repeated. A null URL, or one without
    ``://``, has an empty host and path and gets the default verdict unless a rule fits.
    An empty rule table gives every row the default.
    """
    rules = parse_rules(rules)
    # Bounded by URL syntax: labels of a host times lengths of a path.
    shapes = [(r.labels, r.chars) for r in rules.select(
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))
        .distinct().collect()]
    parsed = (pages.drop("host", "path", "rule", "verdict")
              .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}))
    if not shapes:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    labels = F.size(F.split("host", r"\."))
    keys = F.array(*[F.when((labels >= n) & (F.length("path") >= m), F.struct(
        F.substring_index("host", ".", -n).alias("host"),
        F.substring("path", 1, m).alias("path"))) for n, m in sorted(shapes)])
    candidates = (parsed.select("host", "path").distinct()
                  .select("host", "path", F.explode(keys).alias("c")).where("c IS NOT NULL")
                  .select("host", "path", F.concat("c.host", "c.path").alias("key"),
                          F.length("c.host").alias("host_chars"),
                          F.length("c.path").alias("path_chars")))
    word = F.element_at(build_filter(rules, words).scalar(), _block(F.col("key"), words) + 1)
    possible = candidates.where(word.bitwiseAND(_mask(F.col("key"))) == _mask(F.col("key")))
    hits = possible.join(rules.select("key", "allows"), "key")
    # The longest rule wins; its lengths in the rank give its text back.
    rank = (((F.col("host_chars") + F.col("path_chars")).cast("long") * 2**20
             + F.col("host_chars")) * 2 + F.col("allows").cast("long"))
    best = hits.groupBy("host", "path").agg(F.max(rank).alias("_rank"))

    host_chars = F.shiftright("_rank", 1).bitwiseAND(F.lit(2**20 - 1)).cast("int")
    path_chars = F.shiftright("_rank", 21).cast("int") - host_chars
    rule = F.concat(F.right("host", host_chars), F.left("path", path_chars))
    verdict = F.when(F.col("_rank") % 2 == 1, "allow").when(F.col("_rank") % 2 == 0, "block")
    return (parsed.join(best, ["host", "path"], "left")
            .withColumns({"rule": rule, "verdict": F.coalesce(verdict, F.lit(default))})
            .drop("_rank"))


def rule_table(spark: SparkSession, rules=DEFAULT_RULES) -> DataFrame:
    """The rule list as a table of ``rule`` and ``verdict``."""
    listed = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict"))
                       for r, v in rules])
    return spark.range(1).select(F.inline(listed))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = read_text_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select(
        "page_id", "host", "path", "rule", "verdict")
