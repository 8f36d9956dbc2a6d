"""Main text of web pages, by deducing each host's page template.

A page is read as a sequence of tokens: the text blocks at their element paths, inside articles and
outside them.  Over all pages of a host, a token's occurrence vector says in which pages it appears
and how often.  Tokens with equal vectors form an equivalence class.  A class is part of the template
if each of its tokens fills its place in most pages that have this place; pages with an article and
pages without one have places of their own, so a variant of the template is found beside the main one.
Copies of an article form classes too, but their headings stand where other pages have other headings.

Where a page shows a class in the template's order, what is left between its tokens are the slots that
pages fill with their own text.  As a supplement, slots inside elements that hold menus, forms, adverts
or comments are passed over, and so are those outside the article if a page has one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.storage import stored

#: A place needs this many pages of a host, and a class this share of them, before its tokens count as template.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.6

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
_ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "canvas"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_OUTSIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"} | _RAW
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|adsense|sponsor(?:ed)?|promo(?:tion)?|nav(?:bar|igation)?|menu|side-?bar|footer|masthead|"
                    r"site-header|page-header|breadcrumbs?|cookies?|consent|gdpr|notices?|banner|pop-?up|modal|overlay|newsletter|subscribe|"
                    r"comments?|replies|respond|disqus|related|recommended|share|sharing|social|widget|pagination|pager|login|search)(?:$|[\s_-])", re.I)
_SPACE = re.compile(r"\s+")


def _hash(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\x00".join(parts)) - (1 << 63)


def text_blocks(page: str) -> list[tuple[str, str, bool]]:
    """(element path, text, inside an article) of every block outside menus, forms and the like.

    A closing tag without its opening tag is ignored; an element left open ends with its parent.
    """
    blocks: list[tuple[str, str, bool]] = []
    stack: list[tuple[str, bool, bool]] = []  # name, passed over, inside an article
    parts: list[str] = []
    at = 0

    def flush() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            blocks.append(("/".join(name for name, _, _ in stack if name not in _INLINE), text, bool(stack) and stack[-1][2]))

    while True:
        tag = _TAG.search(page, at)
        if not (stack and stack[-1][1]):
            parts.append(page[at:tag.start() if tag else len(page)])
        if tag is None:
            flush()
            return blocks
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            flush()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        if name in _VOID or tag[3].endswith("/") and name in ("svg", "path"):
            continue
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "p" and stack and stack[-1][0] == "p" or name == "li" and stack and stack[-1][0] == "li":
            stack.pop()
        above, article = (stack[-1][1], stack[-1][2]) if stack else (False, False)
        named = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(tag[3])} if tag[3] else {}
        root = name in ("article", "main") or named.get("role") in ("main", "article")
        labels = f"{named.get('class', '')} {named.get('id', '')}"
        over = (above or name in _OUTSIDE or name == "header" and not article or named.get("role") in _ROLES or "hidden" in named
                or not root and name != "body" and bool(_NAMES.search(labels)))
        stack.append((name, over, article or root))


def block_tokens(blocks: list[tuple[str, str, bool]]) -> list[tuple[int, int]]:
    """(place, token) of every block of a page."""
    kind = "article" if any(article for _, _, article in blocks) else ""
    return [(_hash(kind, path), _hash(kind, path, text)) for path, text, _ in blocks]


def _page_host(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").removeprefix("www.")
    except ValueError:
        return ""


def host_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """host and its ``template``: the classes of tokens (hashes) that its pages share, each in page order.

    Occurrence vectors are compared by the exclusive-or of one hash per page and count, which adds up in
    partial aggregates, so a host with most of the pages is never gathered in one task.  A template
    token fills most pages that have its place, so a host's list does not grow with its pages.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, rows = [], []
            for url, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found: dict[tuple[int, int], list[int]] = {}  # count and first position; a place is a token of itself
                for at, (place, token) in enumerate(block_tokens(text_blocks(page or ""))):
                    found.setdefault((place, place), [1, at])
                    found.setdefault((place, token), [0, at])[0] += 1
                page_hash = str(_hash(url or "", page or ""))
                marks = {n: _hash(page_hash, str(n)) for n in {n for n, _ in found.values()}}
                hosts += [_page_host(url)] * len(found)
                rows += [(place, token, marks[n], at) for (place, token), (n, at) in found.items()]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), *(pa.array(c, pa.int64()) for c in columns)], ["host", "place", "token", "mark", "at"])

    found = pages.select(url_col, html_col).mapInArrow(tokens, "host string, place long, token long, mark long, at long")
    vectors = found.groupBy("host", "place", "token").agg(F.count("*").alias("pages"), F.bit_xor("mark").alias("vector"), F.avg("at").alias("at"))
    vectors = stored(vectors.where(F.col("pages") >= TEMPLATE_SHARE * TEMPLATE_PAGES), "page-tokens")
    places = vectors.where("token = place").select("host", "place", F.col("pages").alias("all_pages"))
    fills = (F.col("all_pages") >= TEMPLATE_PAGES) & (F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))
    classes = (vectors.where("token <> place").join(places, ["host", "place"]).groupBy("host", "pages", "vector")
               .agg(F.array_sort(F.collect_list(F.struct("at", "token")))["token"].alias("tokens"), F.bool_and(fills).alias("shared")))
    return classes.where("shared").groupBy("host").agg(F.collect_list("tokens").alias("template"))


def main_text(page: str | None, template: list[list[int]]) -> str:
    """The page's own text, from the slots between the tokens of its host's template.

    If a page has an article, only slots inside it count.  An article of which the template would take
    the larger part is a copy of others, and a page that shows nothing else has no slots: both stay whole.
    """
    blocks = text_blocks(page or "")
    tokens = [token for _, token in block_tokens(blocks)]
    first = {token: at for at, token in reversed([*enumerate(tokens)])}
    shared: set[int] = set()
    for members in template:
        order = [first.get(token, -1) for token in members]
        if order[0] >= 0 and order == sorted(order):
            shared.update(members)
    article = any(inside for _, _, inside in blocks)
    body = [(text, token) for (_, text, inside), token in zip(blocks, tokens, strict=True) if inside or not article]
    own = [text for text, token in body if token not in shared]
    if not own or article and 2 * sum(map(len, own)) < sum(len(text) for text, _ in body):
        own = [text for text, _ in body]
    return "\n".join(own)


def extract_pages(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """id, url and ``text`` of every page: the main text, one block per line, empty if there is none.

    A null page is an empty one.  Pages without a readable host share one template.  A page that shows
    nothing but its host's template keeps that text.
    """
    host = F.regexp_replace(F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)), r"^www\.", "")
    templates = stored(host_templates(pages, url_col, html_col), "page-templates")
    joined = pages.select(id_col, url_col, html_col, host.alias("host")).join(templates, "host", "left").select(id_col, url_col, html_col, "template")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, template or []) for page, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], [id_col, url_col, "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(extract, f"`{id_col}` {kind}, `{url_col}` string, text string")
