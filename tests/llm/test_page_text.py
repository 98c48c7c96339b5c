"""Main text of small pages written for the test."""

from __future__ import annotations

import pytest

from voltcast.llm.page_text import ARTICLE, extract_pages, extract_text, page_blocks, recurring_blocks


@pytest.mark.parametrize("html, text", [
    ("<article><h1>A &amp; B</h1><p>one<b>two</b>\n three<p>four<br>five</article><footer>no", "A & B onetwo three four five"),
    ("<nav>no</nav><main><header><h1>T</h1></header>x<aside>no</aside>y</main>", "T x y"),
    ("<article>a<script>if (a<b) '</p>'</script>b<!-- <p>no --> c<style>p{}</style></article>", "ab c"),
    ("<article><div class='ad-box'>no<div>no</div></div><p class=cookie>no<p id=adder>yes</article>", "yes"),
    ("<article>x<form>no</form></article><article class=comment>no</article>", "x"),
    ("<ARTICLE>a < b &lt;i&gt; &am", "a < b <i> &am"),
    ("<article><ul><li>a<li class=share>no<li>b</ul><a title='>'>c</a><p title=\"x", "a b c"),
    ("<article>a<b>b</b>c<i>d</i></article>", "abcd"),
    ("<article>é&nbsp;&#x1f600;&#233;</article>", "é \U0001f600é"),
    ("", ""), ("<", "")])
def test_article_text(html, text):
    assert " ".join(t for t, kind in page_blocks(html) if kind == ARTICLE) == text


def test_long_broken_pages_take_linear_time():
    assert page_blocks("<a b='" * 50_000) == []
    assert page_blocks("<!--" * 50_000) == []


def test_blocks_shared_by_pages_recur():
    menu, notice = "home news sport", "please accept our terms of use"
    streams = [[menu, notice, "a story of its own about one thing"], [menu, notice, "something else was told here today"],
               ["please accept", "yes yes yes yes yes yes yes yes yes"]]
    assert recurring_blocks(streams) == [[0, 1], [0, 1], []]


def page(body: str) -> str:
    return (f"<div><a>Home</a> News</div><div>All our best offers of the week</div><div>{body}</div>"
            "<div>Copyright by the big example company</div>")


def test_pages_without_an_article_keep_what_is_unique(spark, tmp_path):
    stories = ["Rain fell on the hills", "A ship left port &amp; came back", "Prices rose by a tenth", "Snow"]
    rows = [(i, f"http://A.example/{i}", page(s), "kept") for i, s in enumerate(stories)]
    rows += [rows[1], (None, "http://a.example:80/x", page("Alone on its host"), "kept"), (8, None, None, "kept"),
             (9, "no host", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    want = {0: "Rain fell on the hills", 1: "A ship left port & came back", 2: "Prices rose by a tenth", 3: "Snow",
            None: "Home News All our best offers of the week Alone on its host Copyright by the big example company",
            8: "", 9: ""}
    got = extract_text(pages).collect()
    assert len(got) == len(rows) and {r.page_id: r.text for r in got} == want
    assert extract_text(pages.limit(0)).count() == 0
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    assert {(r.page_id, r.n_chars) for r in extract_pages(spark, str(tmp_path)).collect()} == {
        (i, len(t)) for i, t in want.items()}


def test_texts_do_not_depend_on_how_many_pages_a_task_compares(spark):
    twice = "A story that two of the many pages of this host tell"
    own = {i: " ".join(f"{word}{i}" for word in "rain fell on the hills today".split()) for i in range(24)}
    rows = [(i, f"http://a.example/{i}", page(f"{twice}</div><div>{text}" if i in (3, 17) else text))
            for i, text in own.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for words in (1_000_000, 90):
        assert {r.page_id: r.text for r in extract_text(pages, array_words=words).collect()} == own
