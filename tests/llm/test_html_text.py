"""Main text of made-up pages with ordinary and with broken markup."""

import random
import time

import pytest

from martlet.llm import html_text


@pytest.mark.parametrize("html, text", [
    ("<div class='page has-sidebar'><article><p>Text</p></article><div class=sidebar>Links</div></div>", "Text"),
    ("<form id=all><nav>Menu</nav><main><p>Text</p></main></form>", "Text"),
    ("<article><div class='no-comments'>Text</div><div class='comments-area'>Nice!<article>Me too</article></div></article>", "Text"),
    ("<article>One <svg/><p>Two</p></article>", "One\nTwo"),
    ("<div><nav>Menu</div><article><div>Text</article>", "Text"),
    ("<nav>Menu<article>Text</article>", "Text"),
    ("<article><a title=it's href=x>Text</a> more</article>", "Text more"),
    ("<article><p class='share-price'>12 &euro;</p><p class='share-buttons'>Tweet</p></article>", "12 €"),
    ("<article>a<!-- > --><script>'</p>'</script>b <span class=ad>Buy</span>c</article></div>d", "ab c"),
    ("<main><article><h1>T</h1></div><p>Body</article><aside>x</aside><p>End</main>out", "T\nBody\nEnd"),
    ("<article><p>Unclosed <aside>side", "Unclosed"),
    ("<article>1 < 2 and<br>3</article>", "1 < 2 and 3"),
    (None, ""),
])
def test_articles(html, text):
    assert "\n".join(html_text.text_lines(html)[0]) == text


@pytest.mark.parametrize("piece", ["<a b", "<a b='", '<a b="x', "<b>", "</b>", "<div class=ad>", "<article>", "<!-", "<script", "&", "<article></div>", "<b></i>"])
def test_a_megabyte_of_broken_markup_is_read_at_once(piece):
    started = time.process_time()
    html_text.text_lines(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 8


def longest(a, b):
    sizes = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            sizes[i + 1][j + 1] = sizes[i][j] + 1 if x == y else max(sizes[i][j + 1], sizes[i + 1][j])
    return sizes[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(400):
        a, b = (rng.choices("abcd", k=rng.randint(0, 12)) for _ in range(2))
        found = [a[i] for i in sorted(html_text.shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == longest(a, b) and all(line in rest for line in found)
    assert len(html_text.shared_lines(["x"] * 4000, ["x"] * 4000)) == 4000


@pytest.mark.parametrize("partitions", [1, 5])
def test_pages_without_articles_lose_what_neighbours_share(spark, partitions):
    """Two copies stand side by side, and keep their text; a host of one page keeps all."""
    page = "<div>Site</div><p>{}</p><div>Read more</div>"
    rows = [(i, f"http://h.example/a/{i}", page.format(f"Text {max(i, 1)}")) for i in range(8)]
    rows += [(8, None, None), (9, "http://alone.example/", page.format("Only")), (10, "http://h.example/b", "<main>Main</main>")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions))
    got = {r["page_id"]: r["text"] for r in found.collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got.pop(0) == "Site\nText 1\nRead more"
    assert got == {**{i: f"Text {i}" for i in range(1, 8)}, 8: "", 9: "Site\nOnly\nRead more", 10: "Main"}


def test_articles_lose_unmarked_menus_that_neighbours_share(spark):
    """Prose stays wherever it stands, and pages that share some of it are copies in part."""
    menu = "<div><a href=/>Home</a> | <a href=/all>All</a></div>"
    page = "<div>Site</div><article>" + menu + "<p>{}</p><p><a href={}>{}</a></p></article>"
    copied = "<article>" + menu + "<p>Copied</p><p>{}</p></article>"
    rows = [(i, f"http://h.example/{i}", page.format(f"Text {i}", i, f"Source {i}")) for i in range(4)]
    rows += [(i, f"http://copies.example/{i}", copied.format(f"Text {i}")) for i in (4, 5)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r["page_id"]: r["text"] for r in found.collect()}
    assert got == {i: f"Text {i}\nSource {i}" for i in range(4)} | {i: f"Home | All\nCopied\nText {i}" for i in (4, 5)}
