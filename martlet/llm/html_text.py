"""Main text of web pages by comparison with the nearest page of the same host, checked by markup.

Pages show their surroundings by repetition. They are numbered by host and path,
each is paired with the neighbour whose path is nearest, and lines that both
pages share in order are found by longest common subsequence. A neighbour with
the very same lines is a copy and tells nothing.

Markup decides which lines may go. A page is read from beginning to end, with a
stack of open elements. Menus, forms, scripts, adverts and reader comments that are
marked as such never count as text. On pages with an ``article`` or ``main`` element,
nothing outside it does, and shared lines inside it go only where they consist of
links, as unmarked menus do: neighbours that share prose as well are partial copies,
and nothing goes. Other pages lose all lines that they share.

Null and empty pages have empty text. Pages without a URL form a host of their
own. Unclosed elements end with their parents or with the page, and a tag that
never closes reaches to the end of the page, as in browsers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import isqrt
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.staging import staged
from martlet.operators.numbering import number_rows

OPENING = re.compile(r"<(?:!--|(/?)([a-z][^\s/>]*)|[!?])", re.IGNORECASE)
ATTRIBUTES = re.compile(r"""(?:[^>"'=]++|=\s*"[^"]*"|=\s*'[^']*'|["'=])*+""")
HIDDEN = frozenset("script style template noscript textarea title".split())  # up to their closing tag
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
SURROUNDINGS = frozenset("aside button dialog footer form head header iframe menu nav object select svg".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTENT = ("article", "main")
PROSE, OPEN, OUTSIDE = "p", "o", "-"  # lines of the text, lines that go where neighbours share them, lines around articles
LABEL = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# A label names surroundings by its last word, but for words that only describe the box.
NAMED = re.compile(
    r"(?!(?:no|has|with|without)[-_])(?:.*[-_])?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|sidebar|menu|nav"
    r"|navbar|navigation|breadcrumbs?|comments?|respond|share|social|related|newsletter|subscribe|popup|modal|footer|header"
    r"|masthead|complementary|contentinfo)(?:[-_](?:area|bar|box|buttons?|container|inner|items?|left|links?|list|right|section"
    r"|top|widget|wrap|wrapper|\d+))*",
    re.IGNORECASE,
)


def names_surroundings(attributes: str) -> bool:
    labels = (label for hit in LABEL.findall(attributes) for label in "".join(hit).split())
    return any(len(label) < 100 and NAMED.fullmatch(label) for label in labels)


def text_lines(html: str | None) -> tuple[list[str], list[tuple[str, str]]]:
    """The text of every block that markup does not exclude, and all unmarked lines of the page as (line, PROSE, OPEN or OUTSIDE)."""
    html, at = html or "", 0
    found: list[tuple[str, str]] = []
    words, unlinked = [], []  # pieces of the current line, and those of them outside links
    elements: list[tuple[str, bool]] = []  # open elements: tag, whether its text is dropped
    levels = [[Counter(), 0]]  # since the page began and since each open article: open tags, dropped elements

    def add(piece: str) -> None:
        words.append(piece)
        if not levels[-1][0]["a"]:
            unlinked.append(piece)

    def finish() -> None:
        if line := " ".join(unescape("".join(words)).split()):
            prose = any(map(str.isalnum, unescape("".join(unlinked))))
            found.append((line, OUTSIDE if len(levels) == 1 else PROSE if prose else OPEN))
        words.clear()
        unlinked.clear()

    def close() -> None:
        tag, dropped = elements.pop()
        if tag in CONTENT and len(levels) > 1 and not levels[-1][0]:
            levels.pop()
        else:
            levels[-1][0] -= Counter((tag,))
            levels[-1][1] -= dropped

    while hit := OPENING.search(html, at):
        if not levels[-1][1]:
            add(html[at : hit.start()])
        ends, tag = bool(hit[1]), (hit[2] or "").lower()
        if not tag:
            end = html.find("-->" if hit[0] == "<!--" else ">", hit.end())
            at = len(html) if end < 0 else end + (3 if hit[0] == "<!--" else 1)
            continue
        attributes = ATTRIBUTES.match(html, hit.end())
        at = attributes.end() + 1
        if tag == "br" and not levels[-1][1]:
            words.append(" ")
        if tag in HIDDEN and not ends:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag in BLOCKS or tag in SURROUNDINGS:
            finish()
        if tag in VOID or tag in HIDDEN or tag in ("html", "body"):
            continue
        if ends:
            while levels[-1][0][tag] and elements[-1][0] != tag:
                close()
            if levels[-1][0][tag] or tag in CONTENT and len(levels) > 1:
                while elements[-1][0] != tag and levels[-1][0]:
                    close()
                if elements[-1][0] == tag:
                    close()
            continue
        dropped = tag in SURROUNDINGS or names_surroundings(attributes[0])
        if attributes[0].endswith("/") and dropped:
            continue
        elements.append((tag, dropped))
        if tag in CONTENT and not dropped and (len(levels) == 1 or not levels[-1][1]):
            levels.append([Counter(), 0])
        else:
            levels[-1][0][tag] += 1
            levels[-1][1] += dropped
    if not levels[-1][1]:
        add(html[at:])
    finish()
    if all(mark == OUTSIDE for _, mark in found):
        found = [(line, OPEN) for line, _ in found]
    return [line for line, mark in found if mark != OUTSIDE], found


def shared_lines(lines: list, other: list) -> set[int]:
    """Indexes in ``lines`` of a longest common subsequence with ``other``, found for many places at a time."""
    places: dict = {}
    for j, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << j
    every = (1 << len(other)) - 1

    def rows_after(row: int, some: list) -> Iterator[int]:
        """``row``, then one per line: a zero bit wherever the common subsequence grows."""
        yield row
        for line in some:
            matched = row & places.get(line, 0)
            row = (row + matched | row - matched) & every
            yield row

    # Few rows are kept; those between them are found again on the way back.
    step = isqrt(len(lines)) + 1
    kept = [row for i, row in enumerate(rows_after(every, lines)) if i % step == 0]
    found, i, j, first, rows = set(), len(lines), len(other), len(lines) + 1, []
    while i and j:
        if i <= first:
            first = (i - 1) // step * step
            rows = list(rows_after(kept[first // step], lines[first : first + step]))
        if rows[i - first] >> j - 1 & 1:
            j -= 1
        else:
            i -= 1
            if rows[i - first] >> j - 1 & 1:
                found.add(i)
                j -= 1
    return found


def repeated_lines(lines: list, marks: str, nearest: list) -> list[int]:
    """Indexes of the ``lines`` that are surroundings, since the ``nearest`` page has them too and their ``marks`` allow it."""
    shared = sorted(shared_lines(lines, nearest))
    return [] if any(marks[i] == PROSE for i in shared) else [i for i in shared if marks[i] == OPEN]


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of ``pages`` (page_id, url, html)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_lines(html.as_py())[1] for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([
                batch.column("address"), batch.column("digest"),
                pa.array([[xxhash.xxh3_64_intdigest(line) >> 1 for line, _ in page] for page in found], pa.list_(pa.int64())),
                pa.array(["".join(mark for _, mark in page) for page in found], pa.string()),
            ], names=["address", "digest", "lines", "marks"])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in frames:
            repeated = []
            for row in df.itertuples():
                own = list(row.lines)
                near = ((row.path_before, row.lines_before), (row.path_after, row.lines_after))
                others = [(path, list(lines)) for path, lines in near if lines is not None and list(lines) != own]
                nearest = max(others, key=lambda n: len(commonprefix([n[0], row.path])), default=("", []))[1]
                repeated.append(repeated_lines(own, row.marks, nearest))
            df = df[["address", "digest"]].assign(repeated=repeated)
            yield df[df["repeated"].map(len) > 0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, repeated in zip(batch.column("html"), batch.column("repeated").to_pylist()):
                gone = set(repeated or ())
                page = enumerate(text_lines(html.as_py())[1])
                texts.append("\n".join(line for i, (line, mark) in page if mark != OUTSIDE and i not in gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    # Equal pages at one address are compared once. Only hashes of lines travel, and pages are read again for their text.
    address = F.coalesce(F.col("url"), F.lit(""))
    digest = F.unhex(F.sha2(F.coalesce(F.col("html"), F.lit("")), 256))
    keyed = pages.select(F.col("page_id").cast("long"), "url", "html", address.alias("address"), digest.alias("digest"))
    signed = keyed.select("address", "digest", "html").mapInArrow(sign, "address string, digest binary, lines array<long>, marks string")
    placed = signed.where("marks != ''").dropDuplicates(["address", "digest"]).select(
        "*", F.lower(F.regexp_extract("address", r"^(?:[^:/?#]+:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract("address", r"^(?:(?:[^:/?#]+:)?//[^/?#]*)?([^?#]*)", 1).alias("path"),
    )
    order = [F.col(c) for c in ("host", "path", "address", "digest")]
    numbered = staged(number_rows(placed, order, "n"), "page-order")

    def beside(step: int, name: str) -> DataFrame:
        columns = [F.col(c).alias(f"{c}_{name}") for c in ("path", "lines")]
        return numbered.select((F.col("n") - step).alias("n"), "host", *columns)

    paired = numbered.join(beside(-1, "before"), ["n", "host"], "left").join(beside(1, "after"), ["n", "host"], "left")
    repeated = staged(paired.mapInPandas(compare, "address string, digest binary, repeated array<int>"), "repeated-lines")
    return keyed.join(repeated, ["address", "digest"], "left").select("page_id", "url", "html", "repeated").mapInArrow(
        read, "page_id long, url string, text string"
    )
