"""Main text of web pages, found by agreement among the pages of a host.

Pages of one host share a template. Each page is parsed on its own first: every
container gets a score for the running text it holds, which counts less with every level
further out, so that the smallest container with nearly all of it wins. The best few are
put forward under a generalised path of tags and classes. Spark adds up the
scores per host and path. In a second pass the winning path of the host decides which
container is the article; a page without it falls back to its own best container.

What stands directly in the containers around the chosen one, such as a title or a first
paragraph, belongs to the article too; what stands in containers beside it does not.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are recognised by tag, role or class and never count as text. A class can mislead:
a container with the page's articles or most of its running text is kept whatever its class,
and one whose class says other things too is dropped only if it lacks running text.

Defined results: a null or empty page, or one without text, gives an empty text. A
page without a host is judged by itself. Rows may repeat.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.joining import join_once_per_key
from tabulon.session import ship_package
from tabulon.sources.staging import staged

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED_TAGS = frozenset(
    "applet aside audio button canvas datalist dialog fieldset footer form head iframe input label map menu nav noembed "
    "noframes noscript object option script select style svg template textarea title video".split())
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
DROPPED_WORDS = frozenset(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice overlay pager pagination "
    "popup promo promoted related replies respond share sharing sidebar signup skip social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Words that add nothing to the class names above.
_FILLERS = frozenset(
    "area bar block bottom box button container group inner item items left link links list outer right row section slot text "
    "top unit wrap wrapper zone".split())
#: Class names that say what a container has or lacks, not what it is.
_ABOUT = re.compile(r"(.*[-_])?(has|with|no|without|is)[-_]", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_CLOSES_LIKE = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
#: Tags that can hold a whole article; all others hold a single text, list or table.
_CONTAINERS = frozenset("article body center div html main section".split())
_ARTICLES = frozenset(("article", "main"))
_IN_HEAD = frozenset("base head link meta noscript script style template title".split())
#: Readers may write more than the author did.
_READERS = frozenset("comment comments disqus replies respond".split())
_SCRAP = 25
#: What running text counts for the next container outwards, and for one around an article.
_OUTWARDS = 0.8
_AROUND_ARTICLE = 0.5
_PUT_FORWARD = 3


class _Block:
    __slots__ = ("parts", "linked", "at")

    def __init__(self, at: int):
        self.parts: list[str] = []
        self.linked = 0
        self.at = at  # number of the innermost element around it


class PageParser(HTMLParser):
    """Collects the text blocks of a page, and the elements around them, numbered from the root inwards."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.parents, self.depths, self.paths, self.tags = [0], [0], [""], [""]
        self.in_article, self.in_heading = [False], [False]
        self.doubtful: dict[int, str] = {}  # containers to drop unless they hold the article, and why
        self._open: list[tuple[str, int, bool]] = []  # tag, number, dropped
        self._open_tags: Counter[str] = Counter()
        self._links = 0
        self._current: _Block | None = None

    def handle_starttag(self, tag, attrs):
        if tag not in _IN_HEAD:
            self._leave_head()
        if tag == "a":
            self._links += 1
        if tag == "br":
            self._add(" ")
        if tag not in BLOCK_TAGS and tag not in DROPPED_TAGS and not self._is_dropped(tag, attrs):
            return
        self._current = None if tag in BLOCK_TAGS else self._current
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._links = 0
            while self._open and self._open[-1][0] == "p":
                self._close(len(self._open) - 1)
            if self._open and self._open[-1][0] in _CLOSES_LIKE.get(tag, ()):
                self._close(len(self._open) - 1)
        parent, dropped = self._open[-1][1:] if self._open else (0, False)
        if not dropped and self._is_dropped(tag, attrs):
            dropped = tag not in BLOCK_TAGS or self._is_dropped_for_sure(tag, attrs)
            if not dropped:
                self.doubtful[len(self.paths)] = self._doubt(tag, attrs)
        name = _general_name(tag, attrs)
        # A path has a fixed length, however deep it is: a digest of the elements around, and the element.
        around = hashlib.blake2b(self.paths[parent].encode(), digest_size=8).hexdigest()
        self.paths.append(f"{around}>{name}")
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.in_article.append(self.in_article[parent] or not dropped and tag in _ARTICLES)
        self.in_heading.append(self.in_heading[parent] or tag in _HEADINGS)
        self.tags.append("" if dropped else tag)
        self._open.append((tag, len(self.paths) - 1, dropped))
        self._open_tags[tag] += 1

    def _close(self, at: int) -> None:
        """Close the open elements from ``at`` inwards."""
        for tag, _, _ in self._open[at:]:
            self._open_tags[tag] -= 1
        del self._open[at:]

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self._links = max(0, self._links - 1)
        if not self._open_tags[tag]:
            return
        at = len(self._open) - 1
        while self._open[at][0] != tag:
            at -= 1
        self._close(at)
        if tag in BLOCK_TAGS:
            self._current = None

    def handle_data(self, data):
        self._add(data)

    def unknown_decl(self, data):
        pass

    def _leave_head(self) -> None:
        """The end tag of the head may be missing; anything that cannot stand in it ends it."""
        if self._open and self._open[-1][0] == "head":
            self._close(len(self._open) - 1)

    def _add(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if self._open and self._open[-1][2]:
            return
        if self._current is None:
            if not data.strip():
                return
            self._current = _Block(self._open[-1][1] if self._open else 0)
            self.blocks.append(self._current)
        self._current.parts.append(data)
        if self._links:
            self._current.linked += len(data)

    def _is_dropped(self, tag, attrs) -> bool:
        return self._is_dropped_for_sure(tag, attrs) or tag == "form" or bool(self._dropped_words(tag, attrs))

    def _is_dropped_for_sure(self, tag, attrs) -> bool:
        inside = bool(self._open_tags["article"] or self._open_tags["main"])
        if tag != "form" and tag in DROPPED_TAGS or tag == "header" and not inside:
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        values = dict(attrs)
        if "hidden" in values or values.get("aria-hidden") == "true" or (values.get("role") or "") in DROPPED_ROLES:
            return True
        return "display:none" in (values.get("style") or "").replace(" ", "")

    def _dropped_words(self, tag, attrs) -> set[str]:
        """Words in the class and id that tell of something other than the article."""
        return _class_words(tag, attrs) & DROPPED_WORDS

    def _doubt(self, tag, attrs) -> str:
        """Whether readers write there, the class says other things too, or it says nothing else."""
        words = _class_words(tag, attrs)
        if not words.isdisjoint(_READERS):
            return "readers"
        return "mixed" if words - DROPPED_WORDS - _FILLERS and tag != "form" else "clear"


def _class_words(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    if not attrs or tag in ("html", "body", "article", "main"):
        return set()
    values = dict(attrs)
    names = f"{values.get('class') or ''} {values.get('id') or ''}".split()
    return {word.lower() for name in names if not _ABOUT.match(name) for word in _WORDS.findall(name)}


def _general_name(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    """A tag with its classes, without the numbers that differ from page to page."""
    classes = sorted({re.sub(r"\d+", "#", name) for name in (dict(attrs).get("class") or "").split()})
    return ".".join([tag, *classes])


def parse(html: str | None) -> tuple[PageParser, list[_Block], list[str]]:
    """The parsed page, its text blocks and their texts."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    texts = [" ".join("".join(block.parts).split()) for block in parser.blocks]
    kept = [(block, text) for block, text in zip(parser.blocks, texts) if text]
    if parser.doubtful:
        dropped = _inside(parser, _without_article(parser, kept))
        kept = [(block, text) for block, text in kept if not dropped[block.at]]
    return parser, [block for block, _ in kept], [text for _, text in kept]


def _inside(page: PageParser, chosen: set[int]) -> list[bool]:
    """For each element whether it is one of the chosen or inside one."""
    inside = [0 in chosen]
    for number in range(1, len(page.parents)):
        inside.append(number in chosen or inside[page.parents[number]])
    return inside


def _sums(page: PageParser, values: list[tuple[int, float]]) -> list[float]:
    """The sum of the values at and inside each element."""
    sums = [0.0] * len(page.parents)
    for number, value in values:
        sums[number] += value
    for number in range(len(sums) - 1, 0, -1):
        sums[page.parents[number]] += sums[number]
    return sums


def _without_article(page: PageParser, blocks: list[tuple[_Block, str]]) -> set[int]:
    """The doubtful containers that do not hold most of what is likely to be the article."""
    with_readers = _inside(page, {number for number, doubt in page.doubtful.items() if doubt == "readers"})
    texts = [(block.at, _running_text(page, block, text)) for block, text in blocks]
    authors = [(at, value) for at, value in texts if not with_readers[at]]
    articles = [(at, value) for at, value in authors if page.in_article[at]]
    total = sum(value for _, value in texts)
    # Articles count first, but a page may use them for teasers, or have all its text where readers seem to write.
    likely = next(part for part in (articles, authors, texts) if 5 * sum(value for _, value in part) >= total)
    held, most = _sums(page, likely), sum(value for _, value in likely) / 2
    running, full = _sums(page, texts), _sums(page, [(block.at, len(text)) for block, text in blocks])
    return {number for number, doubt in page.doubtful.items()
            if held[number] <= most and not (doubt == "mixed" and 2 * running[number] > full[number])}


def _running_text(page: PageParser, block: _Block, text: str) -> int:
    """Characters of running text: none for headings, links and scraps outside paragraphs."""
    if page.in_heading[block.at] or len(text) < _SCRAP and page.tags[block.at] != "p":
        return 0
    return max(0, len(text) - 3 * block.linked)


def container_scores(page: PageParser, blocks: list[_Block], texts: list[str]) -> dict[str, tuple[float, int]]:
    """Score and depth of each path: those of its best container."""
    held = [0.0] * len(page.parents)
    for block, text in zip(blocks, texts):
        held[block.at] += _running_text(page, block, text)
    scores: dict[str, tuple[float, int]] = {}
    for number in range(len(held) - 1, -1, -1):
        tag, parent = page.tags[number], page.parents[number]
        if number == 0 or tag in _CONTAINERS:
            path = page.paths[number]
            scores[path] = max((held[number], page.depths[number]), scores.get(path, (0, 0)))
        if tag in _ARTICLES:
            held[parent] += held[number] * _AROUND_ARTICLE
        else:  # parts of an article count no more than the article
            held[parent] += held[number] * (_OUTWARDS if tag in _CONTAINERS and not page.in_article[parent] else 1)
    return scores


def _preference(item: tuple[str, tuple[float, int]]) -> tuple:
    """Order of containers: by score, then articles, then the inner one if both hold the same text."""
    path, (score, depth) = item
    return score, _tag_of(path) in _ARTICLES, depth if score else -depth, path


def _tag_of(path: str) -> str:
    return path.rsplit(">", 1)[-1].split(".")[0]


def article_text(html: str | None, path: str | None) -> str:
    """The text below ``path``, or below the page's own best container if it has no such path."""
    page, blocks, texts = parse(html)
    if not texts:
        return ""
    inside = _inside(page, {number for number, name in enumerate(page.paths) if name == path})
    if not any(inside[block.at] for block in blocks):
        path = max(container_scores(page, blocks, texts).items(), key=_preference)[0]
        inside = _inside(page, {number for number, name in enumerate(page.paths) if name == path})
    around = _directly_around(page, inside)
    titled = any(inside[block.at] and page.tags[block.at] == "h1" for block in blocks)

    def belongs(block: _Block, text: str) -> bool:
        if inside[block.at]:
            return True
        if not around[block.at] or 2 * block.linked >= len(text):
            return False
        if page.tags[block.at] == "h1" and not titled:
            return True
        return _tag_of(path) not in _ARTICLES and around[block.at] not in ("body", "html", "root")

    return "\n".join(text for block, text in zip(blocks, texts) if belongs(block, text))


def _directly_around(page: PageParser, inside: list[bool]) -> list[str]:
    """For each element outside the chosen ones: the tag of its container if that is around a chosen one, else nothing."""
    around = set()
    for number in range(len(inside) - 1, 0, -1):
        if inside[number] or number in around:
            around.add(page.parents[number])
    tags = ["root"]
    for number in range(1, len(inside)):
        if page.tags[number] in _CONTAINERS:
            tags.append(page.tags[number] if number in around else "")
        else:
            tags.append(tags[page.parents[number]])
    return tags


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page."""
    ship_package(pages.sparkSession)
    host = F.nullif(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    rows = rows.withColumn("host", host)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str, int], float] = {}
            for name, page in zip(batch["host"], batch["html"]):
                scores = container_scores(*parse(page.as_py()))
                best = sorted(scores.items(), key=_preference)[-_PUT_FORWARD:]
                for path, (score, depth) in best:
                    if score > 0:
                        key = (name.as_py(), path, depth)
                        votes[key] = votes.get(key, 0) + score / best[-1][1][0]
            hosts, paths, depths = zip(*votes) if votes else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(depths, pa.int32()),
                 pa.array(votes.values(), pa.float64())], names=["host", "path", "depth", "votes"])

    known = rows.where(F.col("host").isNotNull())
    votes = known.select("host", "html").mapInArrow(vote, "host string, path string, depth int, votes double").groupBy(
        "host", "path", "depth").agg(F.round(F.sum("votes"), 6).alias("votes"))
    semantic = F.col("path").rlike(r">(article|main)[^>]*$")
    best = votes.groupBy("host").agg(F.max_by("path", F.struct("votes", semantic, "depth", "path")).alias("path"))
    # One short row per host, written out, so that Spark can send them to the pages instead of dealing these by host.
    winners = staged(best.join(known.groupBy("host").agg(F.count(F.lit(1)).alias("pages")), "host"), "host-paths")
    total = winners.agg(F.sum("pages")).first()[0] or 0

    def extract_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(page.as_py(), path.as_py()) for page, path in zip(batch["html"], batch["path"])]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    id_type = rows.schema["page_id"].dataType.simpleString()
    return join_once_per_key(rows, winners, "host", "pages", total, "left").select("page_id", "url", "html", "path").mapInArrow(
        extract_batch, f"page_id {id_type}, url string, text string")
