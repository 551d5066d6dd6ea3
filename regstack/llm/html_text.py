"""Extract the main text of web pages by scoring their element tree.

Every paragraph gives points for its length and its commas to the elements
around it, most to the nearest.  An element's points are discounted by the
share of its text that is in links.  The best element is the article's
container; siblings that score well beside it belong to the article too.  If
there are any, or a title or paragraph directly beside the container, the
article goes on around it, and all that is not mostly links is kept there.
Elements that are navigation, advertising, forms, notices or comments by their
tag or their names take no part.  But names like ``has-sidebar`` also stand on
wrappers of whole pages: a block that holds a title or an article and most of
the page's points keeps them, whatever its name.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from regstack.llm import text
from regstack.llm.annotate import annotate
from regstack.sources.tables import read_table

_SKIPPED = frozenset("script style noscript template nav footer aside button select textarea iframe object svg math canvas dialog menu head".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Names in class, id or role of elements that hold no article text.
_UNLIKELY = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies disqus footer gdpr hidden masthead menu modal nav navbar navigation newsletter notice notices pagination paywall popup promo promoted promotion related replies respond share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
#: An open element that ends where one of these begins.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_NAME = re.compile(r"[a-z]+")
#: A tag in which the page breaks off.
_BROKEN_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
_SIBLING_SHARE = 0.2


class _Page(HTMLParser):
    """Blocks of text of a page, each with the element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.skipped, self.doubtful = [-1, 0], ["", "body"], [False, False], [False, False]
        self.open = [0, 1]
        self.blocks: list[tuple[int, str, int]] = []
        self.parts: list[str] = []
        self.in_links = 0
        self.links = 0

    def _end_block(self) -> None:
        if self.parts:
            body = " ".join("".join(self.parts).split())
            if body:
                self.blocks.append((self.open[-1], body, self.in_links))
            self.parts, self.in_links = [], 0

    def _close(self, at: int) -> None:
        for node in self.open[at:]:
            self.links -= self.tag[node] == "a"
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_block()
            for at in range(len(self.open) - 1, 0, -1):
                name = self.tag[self.open[at]]
                if name == "p" or tag in _ENDED_BY.get(name, ()):
                    self._close(at)
                    break
                if name in _BLOCKS:
                    break
        if tag in _VOID:
            self.parts += [" "] if self.parts else []
            return
        above = self.open[-1]
        skipped = self.skipped[above] or tag in _SKIPPED or tag == "header" and not any(self.tag[n] == "article" for n in self.open)
        doubtful = False
        if not skipped and attrs and tag not in ("body", "html", "article", "main"):
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            doubtful = not _UNLIKELY.isdisjoint(_NAME.findall(names))
            skipped = doubtful and tag not in _BLOCKS or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        elif not skipped and tag == "article":
            skipped = any(k in ("class", "id") and v and not {"comment", "comments"}.isdisjoint(_NAME.findall(v.lower())) for k, v in attrs)
        self.parent.append(above)
        self.tag.append(tag)
        self.skipped.append(skipped)
        self.doubtful.append(doubtful or tag == "form")
        self.open.append(len(self.tag) - 1)
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[at]] == tag:
                self._close(at)
                break

    def handle_data(self, data: str) -> None:
        if not self.skipped[self.open[-1]]:
            self.parts.append(data)
            if self.links:
                self.in_links += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def _wanted_blocks(page: _Page) -> list[tuple[int, str, int]]:
    """The blocks outside of doubtful elements; one that is the page's wrapper is none."""
    count = len(page.tag)
    prose, titled = [0.0] * count, [tag in ("article", "main", "h1") and not doubt for tag, doubt in zip(page.tag, page.doubtful, strict=True)]
    for node, body, in_links in page.blocks:
        prose[node] += max(len(body) - in_links, 0)
    for node in range(count - 1, 0, -1):  # elements come after those around them
        prose[page.parent[node]] += prose[node]
        titled[page.parent[node]] |= titled[node]
    left_out = [False] * count
    for node in range(1, count):
        left_out[node] = left_out[page.parent[node]] or page.doubtful[node] and not (titled[node] and 2 * prose[node] > prose[0])
    return [block for block in page.blocks if not left_out[block[0]]]


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by one space."""
    page = _Page()
    page.feed(_BROKEN_TAG.sub("", html))
    page.close()
    blocks, count = _wanted_blocks(page), len(page.tag)
    points, length, linked = [0.0] * count, [0] * count, [0] * count
    block_of = [0] * count
    for node in range(1, count):
        block_of[node] = node if page.tag[node] in _BLOCKS else block_of[page.parent[node]]
    holders = []
    for node, body, in_links in blocks:
        node = block_of[node]
        holder = page.parent[node] if page.tag[node] not in ("div", "section", "article", "main", "body", "td", "") else node
        holders.append(holder)
        points[holder] += 1 + body.count(",") + min(len(body) / 100, 3)
        length[holder] += len(body)
        linked[holder] += min(in_links, len(body))
    for node in range(count - 1, 0, -1):
        above = page.parent[node]
        points[above] += points[node] / 2
        length[above] += length[node]
        linked[above] += linked[node]
    scores = [p * (1 - k / n) if n else 0.0 for p, n, k in zip(points, length, linked, strict=True)]
    scores[0] = 0.0
    best = max(range(count), key=lambda n: scores[n])
    above = best
    while above > 0:
        best = above if page.tag[above] == "article" else best
        above = page.parent[above]
    chosen = {best} | {n for n in range(1, count) if page.parent[n] == page.parent[best] and page.tag[best] not in ("article", "main", "body") and scores[n] > _SIBLING_SHARE * scores[best]}
    if not scores[best]:
        return ""
    around = page.parent[best]
    beside = [page.tag[node] in ("p", "h1") and holder == around and page.tag[best] not in ("article", "body") for (node, _, _), holder in zip(blocks, holders, strict=True)]
    goes_on = page.tag[best] not in ("article", "main", "body") and (len(chosen) > 1 or any(beside))
    inside, about = [False] * count, [False] * count
    for node in range(1, count):
        inside[node] = node in chosen or inside[page.parent[node]]
        about[node] = inside[node] or node == around or about[page.parent[node]]
    return " ".join(
        body for (node, body, in_links), near in zip(blocks, beside, strict=True)
        if near or (about if goes_on and 2 * in_links <= len(body) else inside)[node]
    )


def extract_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Main text of each page's ``html``: ``row`` (the columns in ``keep``) and ``text``.

    Character references are decoded; white space inside a block becomes one
    space.  A null or empty page, and one without an article, gives "".  Pages
    that break off are read as far as they go.  Every row stands for itself.
    """

    def extract(batch: pa.RecordBatch) -> dict:
        return {"text": pa.array([main_text(html or "") for html in batch["text"].to_pylist()], pa.string())}

    named = pages.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("kept"), F.col("html").alias("text"))
    return annotate(named, ["kept"], extract, "text string").select(F.col("row.kept").alias("row"), "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page, with its length in characters."""
    found = extract_text(read_table(spark, tables_dir, "pages"), ["page_id", "url"])
    return found.select("row.*", "text", F.length("text").cast("long").alias("n_chars"))
