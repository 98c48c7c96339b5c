"""Corpus operators against brute force on small tables, odd rows included."""

from __future__ import annotations

import os
import random
import struct
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash

from tests.conftest import assert_same, data_dir
from voltcast.llm import (binary_search, chunk_bpe, decontamination, hilbert_shards, language_id,
                          line_templates, relative_parse, simhash_links, suffix_arrays, url_filter)

random.seed(5)
WORDS = ["alder", "birch", "cedar", "elm", "fir", "hazel", "larch", "maple", "oak", "pine", "rowan",
         "spruce", "willow", "yew", "été", "größe"]


def prose(n: int) -> str:
    return " ".join(random.choice(WORDS) + random.choice(["", "", "s", "en", "ly"]) for _ in range(n))


PASSAGE = prose(60)
# Made-up documents: null, empty, blank, copies, a shared passage, a very long text, no spaces.
TEXTS = [None, "", " \n\t ", "one", prose(80), prose(80), PASSAGE, f"{prose(30)} {PASSAGE} {prose(9)}",
         f"{prose(5)}\n{PASSAGE}", prose(20_000), "x" * 5_000, "ab" * 3_000,
         "Don't <|endoftext|> STOP\u00a0here, e\u0301t\u00e9 \U0001f600 1234"]
TEXTS += [TEXTS[4], TEXTS[4] + " oak"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        [(i, t, "kept", 1.5) for i, t in enumerate(TEXTS)],
        "doc_id long, text string, spans string, n_tokens double")


def empty(df):
    return df.limit(0)


def repeated(items, width: int) -> list[np.ndarray]:
    seen = Counter(tuple(s[i:i + width]) for s in items for i in range(len(s) - width + 1))
    out = []
    for s in items:
        gone = np.zeros(len(s), bool)
        for i in range(len(s) - width + 1):
            if seen[tuple(s[i:i + width])] > 1:
                gone[i:i + width] = True
        out.append(gone)
    return out


def test_repeated_words_match_brute_force(docs):
    words = [(t or "").encode().split() for t in TEXTS]
    expected = {i: (b" ".join(w for w, g in zip(s, gone) if not g).decode(), len(s), int(gone.sum()))
                for i, (s, gone) in enumerate(zip(words, repeated(words, 35)))}
    got = relative_parse.drop_repeated_words(docs)
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in got.collect()} == expected
    assert relative_parse.drop_repeated_words(empty(docs)).count() == 0


def test_repeated_bytes_match_brute_force(docs):
    small = docs.where("length(text) < 10000 OR text IS NULL")
    items = {r.doc_id: (r.text or "").encode() for r in small.collect()}
    expected = {}
    for (i, s), gone in zip(items.items(), repeated(list(items.values()), 200)):
        rest = np.frombuffer(s, np.uint8)[~gone].tobytes()
        runs = int(np.count_nonzero(np.diff(np.r_[0, gone.astype(int)]) == 1))
        expected[i] = (rest, len(s), int(gone.sum()), runs)
    got = suffix_arrays.drop_repeated_bytes(small).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == expected


def test_rows_without_a_key_of_their_own_are_documents(spark):
    texts = [f"{prose(20)} {PASSAGE}", f"{PASSAGE} {prose(9)}", prose(90), prose(90)]
    rows = [(5, texts[0]), (5, texts[0]), (5, texts[1]), (None, texts[2]), (None, texts[3]), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = [(t or "").encode().split() for _, t in rows]
    expected = [(k, len(s), int(gone.sum())) for (k, _), s, gone in zip(rows, words, repeated(words, 35))]
    got = relative_parse.drop_repeated_words(docs).select("doc_id", "n_words", "n_removed").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    data = [(t or "").encode() for _, t in rows]
    expected = [(k, len(s), int(gone.sum())) for (k, _), s, gone in zip(rows, data, repeated(data, 200))]
    named = docs.selectExpr("cast(doc_id AS string) AS name", "text")
    got = suffix_arrays.drop_repeated_bytes(named, key="name").select("name", "n_bytes", "n_removed").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        ((k and str(k), n, m) for k, n, m in expected), key=str)


@pytest.mark.parametrize("symbols", [1, 2, 5, 200])
def test_suffix_array_and_prefixes(symbols):
    for n in (1, 3, 64, 500):
        s = np.array([random.randrange(symbols) + 1 for _ in range(n)] + [0])
        plain = s.tolist()
        order = suffix_arrays.suffix_array(s)
        assert order.tolist() == sorted(range(n + 1), key=lambda i: plain[i:])
        prefixes = suffix_arrays.common_prefixes(s, order)
        for a, b in zip(order[:-1], order[1:]):
            both = os.path.commonprefix([plain[a:], plain[b:]])
            assert prefixes[b] == len(both)


def test_tokens_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in chunk_bpe.tokenize(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert bytes(got[i].token_ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert got[i].decoded == whole.decode(ids, skip_special_tokens=False)
        assert (got[i].n_tokens, got[i].spans) == (len(ids), "kept")
    assert chunk_bpe.tokenize(empty(docs), path).count() == 0


def test_near_duplicate_groups_match_brute_force(docs):
    def simhash(text: str) -> int:
        words = text.encode().lower().split()
        grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = [simhash(t or "") for t in TEXTS]
    lowest = list(range(len(codes)))
    for _ in codes:
        for i, a in enumerate(codes):
            lowest[i] = min(lowest[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 4)
    got = {r.doc_id: (r.code & (1 << 64) - 1, r.component_id)
           for r in simhash_links.near_duplicate_groups(docs).collect()}
    assert got == {i: (c, low) for i, (c, low) in enumerate(zip(codes, lowest))}
    assert simhash_links.near_duplicate_groups(empty(docs)).count() == 0


def test_large_sets_of_near_codes_stay_connected(spark):
    """A chain of codes, each near the next only, in blocks smaller than the set."""
    code, chain = 0, []
    for i in range(60):
        chain.append(code - (code >> 63 << 64))
        code ^= 1 << i
    links = simhash_links.link_codes(spark.createDataFrame([(c,) for c in chain], "code long"), block=7)
    parts = simhash_links.connected_components(links).collect()
    assert len(parts) == 60 and len({p.component for p in parts}) == 1


def test_nearest_codes_match_brute_force(spark):
    rows = [(i, random.getrandbits(63) if i % 3 else 77) for i in range(300)] + [(None, 1), (900, None)]
    table = spark.createDataFrame(rows, "id long, code long")
    got = binary_search.nearest_codes(table, table.where("id % 50 = 0"), 5).collect()
    known = [r for r in rows if None not in r]
    expected = []
    for q, code in known:
        if q % 50 == 0:
            near = sorted(((code ^ c).bit_count(), i) for i, c in known if i != q)[:5]
            expected += [(q, i, d, n) for n, (d, i) in enumerate(near, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert binary_search.nearest_codes(empty(table), table, 5).count() == 0


def test_decontamination_finds_edited_items_only(spark):
    item = decontamination.normalise(prose(40))
    edited = list(item)
    for at in random.sample(range(len(item)), len(item) // 12):
        edited[at] = "q"
    texts = [item.upper(), f"{prose(50)}. {''.join(edited)}! {prose(50)}", prose(200), None, "", item[:90],
             "This is TOO short.", "too shorter", f"{''.join(edited)} {item}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    got = decontamination.find_contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 7), (1, 7), (6, 8), (8, 7)]
    # Capitals of the first text spell a letter with two, hence its edits.
    assert {r.doc_id for r in got if r.distance == 0} == {6, 8}
    assert decontamination.find_contaminated(docs, empty(items)).count() == 0


def test_recurring_lines_are_dropped(spark):
    """Made-up notices with variable fields, in documents that are otherwise their own."""
    notice = "Order {} was sent to our customer {} on day {}"
    texts = [f"{prose(30)}\n{notice.format(i, random.choice(WORDS), i * 7)}\n{prose(30)}" for i in range(30)]
    extra = [None, "", "\n\n", prose(30)]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts + extra)],
                                 "doc_id long, text string, n_dropped int")
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.drop_recurring_lines(docs).collect()}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        assert got[i] == (f"{lines[0]}\n{lines[2]}", 1)
    assert [got[30 + i] for i in range(4)] == [(t, 0) for t in extra]
    assert line_templates.drop_recurring_lines(empty(docs)).count() == 0


def lines_by_rule(texts: list[str | None], least: int = 5) -> list[set[int]]:
    """Numbers of the boilerplate lines of each text, by the rule and without a tree of tables."""
    def mask(words):
        return tuple("<*>" if any(c in "0123456789" for c in w) else w for w in words)

    lines = {t: {i: tuple(x.strip(" \t\r").split(" ")) for i, x in enumerate(t.split("\n")) if x.strip(" \t\r")}
             for t in texts if t is not None}
    leaf = {w: (len(w), mask(w[:3])) for own in lines.values() for w in own.values()}
    counts = Counter((leaf[w], i, x) for own in lines.values() for w in set(own.values())
                     for i, x in enumerate(mask(w)))
    template = {}
    for w in leaf:
        fixed = tuple(x if x != "<*>" and counts[leaf[w], i, x] >= least else None for i, x in enumerate(mask(w)))
        if sum(x is not None for x in fixed) >= 0.6 * len(w):
            template[w] = leaf[w], fixed

    def common(documents):
        seen = Counter(x for t in documents for x in {template.get(w) for w in lines[t].values()} - {None})
        return {x for x, n in seen.items() if n >= least}

    recurring = common(lines)
    own = [t for t in lines if sum(len(w) for w in lines[t].values() if template.get(w) in recurring)
           <= 0.5 * (t.count(" ") + t.count("\n") + 1)]
    boilerplate = common(own) & recurring
    return [{i for i, w in lines.get(t, {}).items() if template.get(w) in boilerplate} for t in texts]


def test_recurring_lines_match_the_rule(spark):
    """Made-up pages: short notices, copies, versions of one page, notices alone, shared keys."""
    article = [prose(12) for _ in range(6)]
    notice, short = "Seen by {} readers since the first of May", "All rights reserved."
    texts = [f"{prose(25)}\n{notice.format(i)}\n\n{prose(9)}\n {short}\r" for i in range(9)]
    texts += ["\n".join([*article, short])] * 7
    texts += ["\n".join([*article[:i], prose(13), *article[i + 1:], notice.format(i)]) for i in range(6)]
    texts += [f"{notice.format(7)}\n{short}", short, "", None, "\n", "12", prose(3_000)]
    rows = [(None if i % 5 == 0 else i // 2, t, i, "at", 1.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy int, at string, `found.doc` double")
    got = {r.copy: r for r in line_templates.drop_recurring_lines(docs).collect()}
    gone = lines_by_rule(texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        kept = text and "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone[i])
        assert (got[i].text, got[i].n_dropped, got[i].at) == (kept, len(gone[i]), "at")
    # Copies and versions lose the notices only.
    assert got[9].text == "\n".join(article) and got[16].n_dropped == 1 and got[23].text == ""


def test_shards_are_even_and_gapless(spark, docs):
    rows = docs.selectExpr("doc_id", "length(text) AS size", "spans", "xxhash64(text) AS group_hash")
    got = hilbert_shards.assign_shards(rows, 4, ["size", "spans"]).toPandas()
    sizes = got.groupby("shard").slot.apply(sorted)
    assert len(got) == len(TEXTS) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert all(s == list(range(len(s))) for s in sizes)
    assert hilbert_shards.assign_shards(empty(rows), 4, ["size"]).count() == 0


def test_curve_visits_neighbours():
    cells = sorted((hilbert_shards.hilbert_index(p, 3), p) for p in np.ndindex(8, 8, 8))
    assert [i for i, _ in cells] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for (_, p), (_, q) in zip(cells, cells[1:]))


def test_url_rules_match_sql(spark):
    con = duckdb.connect()
    urls = [None, "", "no scheme", "HTTP://Example.NET/en/x?y", "http://a.b.example.com/de/", "x://net",
            "http://org/fr/#a", "http://notexample.com/de/1", "http://example.net/en", "ftp://net/?://org/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    frame = pages.toPandas()
    con.register("pages", frame)
    got = url_filter.judge_urls(pages, url_filter.rule_table(spark))
    assert_same(got.drop("url"), con.sql(url_filter.JUDGE_PAGES_SQL).df())
    none = url_filter.judge_urls(pages, url_filter.rule_table(spark).limit(0))
    assert {r.verdict for r in none.collect()} == {"allow"}


def test_language_is_right_on_held_out_documents(spark, docs):
    known = spark.read.parquet(os.path.join(data_dir(), "documents.parquet"))
    held = language_id.held_out()
    model = language_id.fit(known.where(~held))
    tried = language_id.identify(known.where(held & known.lang.isNotNull()), model)
    assert tried.where("lang = lang_pred").count() >= 0.97 * tried.count()
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == ("und", 0.0) and odd[9][0] != "und"
    assert language_id.fit(empty(known)) is None


def test_gradient_matches_differences():
    rng = np.random.default_rng(1)
    model = language_id.new_model(["a", "b"])
    data, valid = rng.integers(0, 9, (6, 3)).astype(np.uint8), np.ones((6, 3), np.float32)
    logits, trace = language_id._run(model.backward, data, valid, True, True)
    push = rng.normal(size=logits.shape).astype(np.float32)
    found = language_id._gradient(model.backward, data, valid, True, trace, push)[1]
    weights = model.backward.recurrent
    for at in [(0, 0), (3, 9), (5, 20)]:
        values = []
        for step in (0.01, -0.01):
            weights[at] += step
            values.append((language_id._run(model.backward, data, valid, True, False)[0] * push).sum())
            weights[at] -= step
        assert abs((values[0] - values[1]) / 0.02 - found[at]) < 0.02
