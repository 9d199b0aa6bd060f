"""Main text of web pages from text-to-tag ratios.

The standard library's streaming parser turns a page into lines (one per block). A
line's ratio is its text outside links per tag; menus, adverts and other page furniture
count as lines without text, unless they wrap the article. Ratios are smoothed with a Gaussian, lines above a threshold
form clusters. Sections whose names leave open what they are stay if clusters fill them. The article is the article element that holds most of their text or, on pages
without one, the smallest part of the page that holds all of it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.work import corpus_table

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead "
    "title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = frozenset("button canvas head iframe noscript object script select style svg template textarea title".split())
FURNITURE = frozenset("aside dialog fieldset footer form menu nav".split())
MAY_WRAP = frozenset(("fieldset", "form"))  # some pages are one form
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3"))
DENSE = 50.0  # characters per tag
HEAD = frozenset("base link meta noscript script style template title".split())  # anything else starts the body
# Words in class, id or role that name page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs commentlist comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter pagination popup promo respond sidebar signup "
    "sponsor sponsored subscribe toolbar widget".split())
# Words that do so too, unless they stand with one that names a subject, as in related-work.
AMBIGUOUS_WORDS = frozenset("alert banner comment notice related replies search share sharing skip social".split())
PLACES = frozenset("bottom global left main page post primary right secondary site top".split())
PARTS = PLACES | frozenset(
    "area articles bar block box button buttons container content form icons inner item items link links list news posts section stories "
    "title topics wrap wrapper".split())
NAMED_HEADER = re.compile(r"(?:^|[-_\s])(?:header|masthead|topbar)(?:$|[-_\s])")


@lru_cache(maxsize=10_000)
def furniture_by_name(names: str) -> bool | None:
    """Whether class, id or role name page furniture; None if only the text can tell."""
    found: bool | None = False
    for name in names.split():
        words = [x for x in re.split("[-_]+", name) if x]
        sure = [x in FURNITURE_WORDS for x in words]
        if any(sure):
            # Not content-sidebar or has-menu, which hold more than that.
            if all(x in PLACES for x in words[:sure.index(True)]):
                return True
            found = None
        elif any(x in AMBIGUOUS_WORDS for x in words):
            if all(x in AMBIGUOUS_WORDS or x in PARTS for x in words):
                return True
            found = None
    return found


@dataclass
class Element:
    tag: str
    number: int
    no_text: bool
    flags: tuple[int, ...]  # the elements around it, or itself, that look like furniture
    in_article: bool


@dataclass
class Line:
    parts: list[tuple[str, tuple[int, ...], bool]]  # text, flags, whether in a link
    tags: int
    inside: tuple[int, ...]
    tag: str
    text: str = ""
    link_chars: int = 0

    @property
    def furniture(self) -> bool:
        return not self.text

    def read(self, wrappers: set[int]) -> None:
        """Take the text that lies in no furniture, apart from ``wrappers``."""
        parts = [(text, linked) for text, flags, linked in self.parts if wrappers.issuperset(flags)]
        self.text = " ".join("".join(text for text, _ in parts).split())
        self.link_chars = sum(len(text.strip()) for text, linked in parts if linked)


class PageLines(HTMLParser):
    """The lines of one page, in order, each with the elements it lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[Element] = []
        self.articles: set[int] = set()
        self.mains: set[int] = set()
        self.headers: set[int] = set()
        self.named: set[int] = set()  # furniture by its name or tag, which can't be a whole article
        self.doubtful: set[int] = set()
        self.parts: list[tuple[str, tuple[int, ...], bool]] = []
        self.tags = self.seen = self.links = 0
        self.other_text = False

    def end_line(self) -> None:
        if self.other_text or any(not text.isspace() for text, _, _ in self.parts):
            self.lines.append(Line(self.parts, self.tags, tuple(e.number for e in self.open), self.open[-1].tag if self.open else ""))
        self.parts, self.tags, self.other_text = [], 0, False

    def close_down_to(self, tag: str, stop: frozenset[str]) -> None:
        """End the innermost open ``tag`` with all in it, unless an element of ``stop`` holds it off."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                self.links -= sum(e.tag == "a" for e in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag in stop:
                return

    def start_body(self) -> None:
        """Leave a head whose end tag was left out."""
        if self.open and self.open[-1].tag == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.seen += 1
        if tag not in HEAD:
            self.start_body()
        if tag in BLOCKS:
            self.end_line()
            self.close_down_to("p", BLOCKS - {"p"})
            if tag in ("li", "option", "dt", "dd", "tr", "td", "th"):
                self.close_down_to(tag, frozenset(("ul", "ol", "dl", "table", "select", "menu")))
        self.tags += 1
        within = self.open[-1] if self.open else Element("", 0, False, (), False)
        if tag == "br":
            self.parts.append((" ", within.flags, False))
        if tag in VOID:
            return
        named = {k: (v or "").lower() for k, v in attrs}
        names = " ".join(named.get(k, "") for k in ("class", "id", "role"))
        by_name = furniture_by_name(names)
        unseen = "hidden" in named or "display:none" in named.get("style", "").replace(" ", "") or named.get("aria-hidden") == "true"
        furniture = tag in FURNITURE or bool(by_name) or unseen
        if by_name or unseen or tag in FURNITURE - MAY_WRAP:
            self.named.add(self.seen)
        elif by_name is None:
            self.doubtful.add(self.seen)
        header = not furniture and not within.in_article and (tag == "header" or bool(NAMED_HEADER.search(names)))
        flags = (*within.flags, self.seen) if furniture or header else within.flags
        if header:
            self.headers.add(self.seen)
        no_text = within.no_text or tag in NO_TEXT
        if tag in ("html", "body"):
            no_text, flags = False, ()
        self.open.append(Element(tag, self.seen, no_text, flags, within.in_article or tag in ARTICLES))
        self.links += tag == "a"
        if tag in ARTICLES and not no_text:
            self.articles.add(self.seen)
            if tag == "main":
                self.mains.add(self.seen)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        self.close_down_to(tag, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.start_body()
        if self.open and self.open[-1].no_text:
            self.other_text |= not data.isspace()
        else:
            self.parts.append((data, self.open[-1].flags if self.open else (), self.links > 0))


def article_wrappers(page: PageLines) -> set[int]:
    """Elements that look like furniture, but wrap the page's article.

    Such an element holds the main element, an article far longer than those outside furniture, or,
    if no article element is outside furniture, three quarters of the page's text. In the last case
    a titled text before it is the article, and what is named a menu, notice or discussion never is.
    """
    chars: Counter = Counter()  # outside links, by flags, innermost article, main and heading
    for line in page.lines:
        article = next((n for n in reversed(line.inside) if n in page.articles), 0)
        main = next((n for n in line.inside if n in page.mains), 0)
        for text, flags, linked in line.parts:
            if not linked:
                chars[flags, article, main, line.inside[-1] if line.tag in HEADINGS else 0] += len(text.strip())
    wrappers: set[int] = set()
    while True:
        # What each outermost flagged element holds; 0 stands for text outside furniture.
        held: Counter = Counter()
        articles: Counter = Counter()
        mains, titles = set(), []
        for (flags, article, main, heading), n in chars.items():
            top = next((x for x in flags if x not in wrappers), 0)
            if not n:
                continue
            if heading and not top:
                titles.append(heading)
            elif not heading:
                held[top] += n
            if article and article >= top:
                articles[top, article] += n
            if main and main >= top:
                mains.add(top)
        longest: dict[int, int] = {}
        for (top, article), n in articles.items():
            if top or article not in page.mains:
                longest[top] = max(n, longest.get(top, 0))
        free, most = longest.pop(0, 0), max(longest.values(), default=0)
        found = mains - {0} if 0 not in mains else set()
        found = found or {x for x, n in longest.items() if n > 4 * free and 4 * n >= most}
        if not found and not free:
            found = {x for x, n in held.items() if x and x not in page.named and 4 * n >= 3 * held.total()
                     and not (20 * held[0] > n and min(titles, default=x) < x)}
        if not found:
            return wrappers
        wrappers |= found


def smoothed_ratios(lines: list[Line], sigma: float) -> np.ndarray:
    # Prose counts alike from DENSE on, so that one very long paragraph can't make the others look sparse.
    ratios = np.array([0.0 if x.furniture else min(DENSE, max(0, len(x.text) - x.link_chars) / max(1, x.tags)) for x in lines])
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach), kernel / kernel.sum(), mode="valid")


def innermost_around(lines: list[Line]) -> int:
    """The number of the innermost element that holds all of ``lines``; 0 if none does."""
    shared = set.intersection(*(set(x.inside) for x in lines)) if lines else set()
    return max(shared, default=0)


def main_text(html: str, sigma: float = 1.0) -> str:
    """The article's blocks joined by newlines; empty if the page has none."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.lines
    wrappers = article_wrappers(page)
    for line in lines:
        line.read(wrappers)
    if all(x.furniture for x in lines):
        return ""
    smooth = smoothed_ratios(lines, sigma)
    clustered = smooth >= smooth.std()
    held: Counter = Counter()  # characters of clustered lines in each element
    sizes: Counter = Counter()
    for line, good in zip(lines, clustered):
        sizes.update(dict.fromkeys(line.inside, len(line.text)))
        if good and not line.furniture:
            held.update(dict.fromkeys((0, *line.inside), len(line.text)))
    total = held.pop(0, 0)
    # Where a name leaves it open, sparse text is furniture, unless it is most of what the page has.
    sparse = {x for x in page.doubtful if 2 * held[x] < min(sizes[x], total)}
    for line in lines:
        if sparse.intersection(line.inside):
            line.text = ""
    # Elements are numbered in page order, so of nested ones the innermost has the highest number.
    most = max((n for n, chars in held.items() if 4 * chars >= 3 * total), default=0)
    region = next((n for x in lines if most in x.inside for n in x.inside[: x.inside.index(most) + 1] if n in page.articles), None)
    marked = region is not None
    if not marked:
        # Without an article element, the article reaches from its title over all dense text.
        titles = [x for x in lines if x.tag == "h1"]
        title = next((x for x in titles if not x.furniture), None)
        if title is None and len(titles) == 1:
            # The only title of a page may stand in its header; a link there names the site.
            titles[0].read(wrappers | page.headers)
            title = titles[0] if 2 * titles[0].link_chars <= len(titles[0].text) else None
            if title is None:
                titles[0].text = ""
        region = innermost_around([x for x, good in zip(lines, clustered) if not x.furniture and (good or x is title)])
    # A marked article keeps its lists of links, such as sources; elsewhere they may be menus.
    return "\n".join(x.text for x, good in zip(lines, clustered) if not x.furniture and (region in x.inside or not region)
                     and (marked or good or 2 * x.link_chars <= len(x.text)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``; n_chars counts code points.

    White space inside a block becomes one space and character references are decoded. A null
    or empty page, and one without an article, has an empty text. Other columns are ignored.
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_main_text(corpus_table(spark, root, "pages"))
