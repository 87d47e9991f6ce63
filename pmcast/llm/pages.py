"""Main text of web pages, without what surrounds the article.

A page is read into blocks of text.  Blocks in menus, page headers, footers, sidebars, notices,
adverts, forms and comments are left out.  If the page marks its article or main part, the rest of
that part is the text, whole.  Of other pages, what the template of their host prints is left out
as well (see ``page_templates``), so that the slots it fills remain.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmcast.llm.page_templates import deduce_templates, with_template

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|select|button|svg|iframe|object|title)\b[^>]*+(?:(?<=/)>|>.*?(?:</(?P=raw)\s*+>|\Z))
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>
    |<[!?/][^>]*+>""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one of their kind begins.
OPEN_ENDED = frozenset("p li dt dd td th tr option".split())
MAIN = frozenset(("article", "main"))
ASIDE = frozenset("nav footer aside menu dialog".split())
#: A class, id or role made of these words alone marks a part around the article; one with other words
#: as well (``ad-slot``) does so unless that part holds most of the page's text.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promotion related replies respond share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
#: Words of names that tell what a part has beside it or lacks (``with-sidebar``), not what it is.
TELLING_WORDS = frozenset("has layout no with without".split())
WORD = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that belong to the running text of the part around them.
RUNNING = HEADINGS | frozenset("blockquote figcaption figure header hgroup p pre".split())

#: How surely an element is around the article: unless it holds most of the text, but for an article in it, wholly.
DOUBTFUL, OUTER, WHOLLY = 1, 2, 3


@dataclass(slots=True)
class Block:
    """Text between two block boundaries: white space collapsed, references decoded."""

    text: str
    holder: int  #: hash of the path of elements around it
    aside: bool
    main: int  #: 0 outside a main part, 1 in ``<main>``, else the number of its outermost article
    doubt: int  #: number of the innermost doubtful element around it, or 0
    part: int  #: number of the element whose running text it belongs to
    heading: bool


@dataclass(slots=True)
class Element:
    tag: str
    path: int = 0
    aside: int = 0
    main: int = 0
    doubt: int = 0
    part: int = 0


def _hash(text: str) -> int:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _aside(tag: str, names: str, in_main: bool) -> int:
    """How surely an element is around the article; 0 if nothing says so."""
    if tag in ("html", "body", "main"):
        return 0
    found = WHOLLY if tag in ASIDE else OUTER if tag == "header" and not in_main else DOUBTFUL if tag == "form" else 0
    for name in names.split():
        words = set(WORD.findall(name))
        telling = words & ASIDE_WORDS
        if not telling or words & TELLING_WORDS or in_main and telling == {"header"} or tag == "form" and telling == {"form"}:
            continue
        if tag in INLINE and (telling != words or words == {"comment"}):  # as in highlighted code
            continue
        found = max(found, WHOLLY if telling & COMMENT_WORDS else OUTER if telling == words else DOUBTFUL)
    return found if tag != "article" or found == WHOLLY else 0


def read_page(source: str) -> list[Block]:
    """Blocks of text in page order; broken markup is read as far as it goes."""
    blocks: list[Block] = []
    stack = [Element("")]
    line: list[str] = []
    doubts = [0]  # of each doubtful element, the one around it
    opened = 1

    def close_block() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            e = stack[-1]
            blocks.append(Block(text, e.path, e.aside > 0, e.main, e.doubt, e.part, e.tag in HEADINGS))

    at = 0
    for found in TOKEN.finditer(source):
        if found.start() > at:
            line.append(html.unescape(source[at : found.start()]))
        at = found.end()
        tag = found["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if found["end"]:
            if tag not in INLINE:
                close_block()
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    close_block()
                    del stack[k:]
                    break
            continue
        rest = found["rest"]
        names = " ".join(a or b or c for a, b, c in NAMES.findall(rest)).lower() if "=" in rest else ""
        aside = _aside(tag, names, stack[-1].main > 0)
        if tag in INLINE and not aside:
            continue
        close_block()
        if tag in VOID:
            continue
        while stack[-1].tag == "p" and tag not in INLINE or stack[-1].tag == tag and tag in OPEN_ENDED:
            stack.pop()
        if rest.endswith("/") and tag in ("path", "g"):
            continue
        around = stack[-1]
        opened += 1
        shown = "" if tag in ("html", "body") else DIGITS.sub("", names)  # numbers in names differ by page
        inner = Element(tag, _hash(f"{around.path}<{tag} {shown}"), around.aside, around.main, around.doubt, around.part)
        if tag not in RUNNING:
            inner.part = opened
        if tag == "main" or tag == "article" and around.aside < WHOLLY:
            inner.aside = inner.doubt = 0
        if tag in MAIN:
            inner.main = 1 if tag == "main" else around.main or opened
        if aside == DOUBTFUL:
            doubts.append(inner.doubt)
            inner.doubt = len(doubts) - 1
        else:
            inner.aside = max(inner.aside, aside)
        stack.append(inner)
    line.append(html.unescape(source[at:]) if not source[at:].startswith("<") else "")
    close_block()
    if len(doubts) > 1:
        _settle(blocks, doubts)
    return blocks


def _settle(blocks: list[Block], doubts: list[int]) -> None:
    """Set aside the doubtful elements, but for those that hold most of the text: they are the page itself."""
    held = [0] * len(doubts)
    for b in blocks:
        held[b.doubt] += 0 if b.aside else len(b.text)
    total = sum(held)
    for k in range(len(doubts) - 1, 0, -1):
        if doubts[k]:
            held[doubts[k]] += held[k]
    left_out = [False] * len(doubts)
    for k in range(1, len(doubts)):
        left_out[k] = left_out[doubts[k]] or 2 * held[k] <= total
    for b in blocks:
        b.aside = b.aside or left_out[b.doubt]


def block_token(block: Block) -> int:
    return _hash(f"{block.holder}>{block.text}")


def page_tokens(source: str) -> list[int]:
    """What a template is deduced from: in page order, the place of each block and the block there."""
    return [t for b in read_page(source) for t in (b.holder, block_token(b))]


def _marked(blocks: list[Block]) -> list[Block]:
    """Blocks of the part that the page marks as main; none if it marks several articles that only tease others."""
    parts = {b.main for b in blocks if b.main}
    if 1 in parts:
        return [b for b in blocks if b.main == 1]
    inside = [b for b in blocks if b.main]
    if len(parts) > 1 and 2 * sum(len(b.text) for b in inside) < sum(len(b.text) for b in blocks):
        return []
    return inside


def _slots(blocks: list[Block], template: frozenset[int]) -> list[Block]:
    """Blocks that the template doesn't print, and its headings between two of them in one running text."""
    printed = [block_token(b) in template for b in blocks]
    first: dict[int, int] = {}
    last: dict[int, int] = {}
    for k, b in enumerate(blocks):
        if not printed[k]:
            first.setdefault(b.part, k)
            last[b.part] = k
    return [
        b for k, b in enumerate(blocks) if not printed[k] or b.heading and b.part in first and first[b.part] < k < last[b.part]
    ]


def main_text(source: str, template: frozenset[int] = frozenset()) -> str:
    """Blocks of the page's main part, joined by spaces; if none is marked, the slots of its template."""
    blocks = [b for b in read_page(source) if not b.aside]
    found = _marked(blocks) or _slots([b for b in blocks if not b.main], template)
    return " ".join(b.text for b in found)


def host_of(url: Column) -> Column:
    """Host part of a URL in lower case, empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))


def templates(pages: DataFrame) -> DataFrame:
    """Tokens that the template of each host prints, as ``host`` and ``token``, from columns ``host`` and ``html``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [page_tokens(source.as_py() or "") for source in batch.column("html")]
            marks = pa.array([_hash(" ".join(map(str, found))) for found in tokens], pa.int64())
            columns = [batch.column("host"), marks, pa.array(tokens, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "page", "tokens"])

    read = pages.select("host", "html").mapInArrow(run, "host string, page long, tokens array<long>")
    return deduce_templates(read.dropDuplicates(["host", "page"]))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page; a null or empty page has an empty text.

    Null and repeated ids are kept as they are, and other columns are ignored.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str, frozenset[int]] = {}
            texts = []
            for host, source, template in zip(batch.column("host").to_pylist(), batch.column("html"), batch.column("template"), strict=True):
                if host not in known:
                    known[host] = frozenset(t["token"] for t in template.as_py() or ())
                texts.append(main_text(source.as_py() or "", known[host]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return with_template(rows, templates(rows)).mapInArrow(run, f"page_id {kind}, url string, text string")
