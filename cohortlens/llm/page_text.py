"""The main text of web pages, by text-to-tag ratio.

A page is read as a stream of parser events, which give its lines (blocks of
text) and the tags met in each. The ratio of text to tags is smoothed along the
page; lines above a threshold mark content, and each region of the page that
holds such a line is kept whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.tables import corpus

#: Elements that never hold main text.
OUTSIDE = {
    "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "head", "title", "menu", "dialog",
    "button", "select", "textarea", "iframe", "object", "svg", "canvas", "audio", "video",
}
#: Words that, alone as an element's class, id or role, say that it is not main text.
NAMED_OUTSIDE = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "adbox", "sponsor", "sponsored", "sponsors", "promo", "promos", "promotion",
    "banner", "cookie", "cookies", "consent", "notice", "notices", "gdpr", "popup", "modal", "newsletter", "subscribe", "signup", "nav", "navbar",
    "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "sidebar", "complementary", "contentinfo", "related",
    "recommended", "share", "sharing", "social", "comment", "comments", "disqus", "replies", "search", "login",
}
#: Words that can stand beside those in a name without changing what it says.
PLACES = {"site", "page", "main", "global", "top", "bottom", "left", "right", "primary", "secondary", "bar", "box", "block", "list", "links", "slot", "area", "unit", "wrapper", "container"}
WORD_OF_NAME = re.compile(r"[a-z]+")
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li", "main", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
REGIONS = {"article", "main", "section", "div", "body", "td"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
CONTENT = {"article", "main"}
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
CELLS = {"td", "th", "caption"}
#: Elements whose inside no end tag of another element reaches out of, but for those of tables.
SCOPES = CELLS | {"table", "template", "object", "button"}
ENDS_P = BLOCKS - {"body", "caption", "dd", "dt", "html", "legend", "li", "tbody", "td", "tfoot", "th", "thead", "tr"} | {
    "aside", "dialog", "footer", "form", "menu", "nav", "p",
}
#: For a start tag: the open elements that it ends, and those that shield what is around them.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"} | SCOPES),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"} | SCOPES)),
    **dict.fromkeys(("td", "th"), (CELLS, {"table", "tr"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot"}, {"table"})),
    "body": ({"head"}, set()),
}


@lru_cache(maxsize=10_000)
def says_outside(name: str) -> bool:
    """Whether a class, id or role names something other than main text, by all its words.

    So ``site-header`` does, and ``share-price``, ``entry-header`` and ``has-sidebar`` don't.
    """
    words = set(WORD_OF_NAME.findall(name))
    return bool(words & NAMED_OUTSIDE) and words <= NAMED_OUTSIDE | PLACES


class Lines(HTMLParser):
    """Collects a page's lines: text, tags met, and region."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.text: list[str] = []
        self.tags = 0
        self.region = self.regions = 0
        self.open: list[tuple[str, int]] = []
        self.content = 0
        self.elements: list[str] = []
        #: How often each tag is among the open elements, and among the open regions.
        self.held, self.held_regions = Counter(), Counter()
        self.outside = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, self.region))
            self.tags = 0
        self.text = []

    def end_elements(self, tags: set[str], shields: set[str]) -> None:
        """End the innermost open element of ``tags`` and all in it, unless one of ``shields`` is between."""
        at = len(self.elements) if any(self.held[t] for t in tags) else 0
        while at:
            at -= 1
            if self.elements[at] in tags:
                self.held.subtract(self.elements[at:])
                del self.elements[at:]
                break
            if self.elements[at] in shields:
                break
        if len(self.elements) < self.outside:
            self.outside = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.elements and self.elements[-1] == "head" and tag not in IN_HEAD:
            self.end_elements({"head"}, set())
        if tag in ENDS_P or tag in ENDED_BY:
            self.end_elements({"p"}, SCOPES)
        if tag in ENDED_BY:
            self.end_elements(*ENDED_BY[tag])
        if tag not in VOID and (self.outside or tag in BLOCKS or tag in OUTSIDE or self.named_outside(attrs)):
            self.elements.append(tag)
            self.held[tag] += 1
        if self.outside:
            return
        self.tags += 1
        if tag in OUTSIDE or tag == "header" and not self.content or tag not in ("html", "body", "main") and self.named_outside(attrs):
            self.end_line()
            if tag not in VOID:
                self.outside = len(self.elements)
        elif tag == "br":
            self.text.append(" ")
        elif tag in BLOCKS:
            self.end_line()
            if tag in REGIONS:
                self.open.append((tag, self.region))
                self.held_regions[tag] += 1
                self.regions += 1
                self.region = self.regions
                self.content += tag in CONTENT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def named_outside(self, attrs: list[tuple[str, str | None]]) -> bool:
        return any(k in ("class", "id", "role") and v and any(map(says_outside, v.lower().split())) for k, v in attrs)

    def handle_endtag(self, tag: str) -> None:
        own = self.outside and tag == self.elements[self.outside - 1]
        self.end_elements({tag}, set() if tag in ("table", "tbody", "thead", "tfoot", "tr", "body", "html") else SCOPES - {tag})
        if self.outside or own:
            return
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            if self.held_regions[tag]:
                while self.open:
                    closed, self.region = self.open.pop()
                    self.held_regions[closed] -= 1
                    self.content -= closed in CONTENT
                    if closed == tag:
                        break

    def handle_data(self, data: str) -> None:
        if self.elements and self.elements[-1] == "head" and data.strip():
            self.end_elements({"head"}, set())
        if not self.outside:
            self.text.append(data)


def smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian smoothing along the page; the ends repeat the outermost lines."""
    reach = int(np.ceil(2 * sigma))
    weights = np.exp(-(np.arange(-reach, reach + 1) ** 2) / (2 * sigma**2))
    return np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), "valid")


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The blocks of the page's content regions, two line feeds between them.

    A region is content if one of its lines has a smoothed text-to-tag ratio of at
    least the page's mean or, where that is lower, the larger of the ratios' standard
    deviation and half the mean.
    """
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return ""
    ratios = smoothed(np.array([len(text) / max(tags, 1) for text, tags, _ in lines]), sigma)
    threshold = min(ratios.mean(), max(ratios.std(), ratios.mean() / 2))
    kept = {region for (_, _, region), ratio in zip(lines, ratios, strict=True) if ratio >= threshold}
    return "\n\n".join(text for text, _, region in lines if region in kept)


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([*map(len, texts)], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    pages has page_id, url and html; other columns are ignored. A null or empty
    page has an empty text. Ids may be null or repeated; an empty table gives an
    empty result.
    """
    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(corpus(spark, root, "pages"))
