"""Main text of web pages, by the template that pages of one host share.

Containers and the texts in them are a page's tokens.  Tokens that occur in
the same pages form an equivalence class; a text in the class of the container
around it is part of the host's template and is left out.  What remains is
the article, or lies in it where the pages mark one.  Names of menus, adverts
and the like help with side parts whose texts change from page to page.
"""

from __future__ import annotations

import html as entities
import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import written
from shoplens.llm.tokens import bounded_slices
from shoplens.llm.urls import host_of

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)"
                    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|</?[a-z!?][^>]*>""", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_CONTAINERS = {"html", "body", "article", "main", "div", "section", "table", "tbody", "tr", "td", "center"}
_BLOCKS = _CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre", "figure",
    "figcaption", "th", "thead", "tfoot", "caption", "hr", "address", "details", "summary", "fieldset",
    "nav", "footer", "aside", "header", "form", "dialog", "menu", "head"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ARTICLES = ("article", "main")
_VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
#: Elements that never hold article text, and words in class, id or role that say the same.
_SIDE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "head", "button", "select", "iframe"}
_SIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "sponsored", "promo", "nav", "navbar",
               "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "masthead", "cookie", "cookies",
               "consent", "notice", "popup", "modal", "newsletter", "subscribe", "share", "social", "related",
               "comment", "comments", "disqus", "search", "complementary", "contentinfo"}
#: Those of them that also name parts of an article, such as a table of dishes, and so tell nothing inside one.
_ARTICLE_WORDS = {"menu", "search"}


def _words(names: list[str]) -> set[str]:
    return set(re.split(r"[^a-z]+", " ".join(names).lower())) - {""}


def page_blocks(html: str) -> list[tuple[tuple[str, ...], str, bool]]:
    """The page's text blocks in order: the containers around it, the text, and if it is a heading.

    Side parts, scripts, styles and comments are left out.  The names of a
    heading, and ids inside an article, are link targets and tell nothing of
    its kind.  White space in a block becomes one space; a block without text
    is dropped.  Elements left open end with the element around them.
    """
    blocks: list[tuple[tuple[str, ...], str, bool]] = []
    stack: list[tuple[str, str, bool]] = []
    parts: list[str] = []
    heading = False

    def flush():
        text = " ".join(entities.unescape("".join(parts)).split())
        if text:
            blocks.append((tuple(key for _, key, _ in stack if key), text, heading))
        parts.clear()

    at = 0
    for token in _TOKEN.finditer(html):
        if not (stack and stack[-1][2]):
            parts.append(html[at:token.start()])
        at = token.end()
        if not token[3]:
            continue
        closing, name = token[2], token[3].lower()
        if name == "br":
            parts.append(" ")
        if name in _BLOCKS:
            flush()
            heading = name in _HEADINGS and not closing
        if closing:
            if any(tag == name for tag, _, _ in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if name in _VOID or token[4].endswith("/"):
            continue
        if name in ("p", "li") and stack and stack[-1][0] == name:
            stack.pop()
        names = _NAMES.findall(token[4]) if token[4] else []
        inside = bool(stack and stack[-1][2])
        in_article = any(tag in _ARTICLES for tag, _, _ in stack)
        words = _words([v for k, v in names if not (in_article and k.lower() == "id")]) if name not in _HEADINGS else set()
        if in_article:
            words -= _ARTICLE_WORDS
        side = (inside or name in _SIDE_TAGS or not _SIDE_WORDS.isdisjoint(words)
                or (not in_article and "header" in (name, *words)))
        if side or name in _CONTAINERS:
            marks = sorted(_words([v for _, v in names])) if not side else []
            stack.append((name, "" if side else ".".join([name, *marks]), side))
    if not (stack and stack[-1][2]):
        parts.append(html[at:])
    flush()
    return blocks


#: Kinds of tokens: texts without digits, texts with digits, texts with any digits, headings; containers by the
#: text directly in them, and articles.
_PLAIN, _DIGITS, _ANY_DIGITS, _HEADING, _BOX, _ARTICLE = range(6)


def _article_of(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path down to the outermost article, or the empty path of the page."""
    for depth, key in enumerate(path, 1):
        if key.split(".")[0] in _ARTICLES:
            return path[:depth]
    return ()


def _text_tokens(path: str, text: str, heading: bool) -> list[tuple[int, int]]:
    """``(kind, digest)`` of a text in its container; numbers in headings are never set aside."""
    digest = lambda kind, t: (kind, xxhash.xxh3_64_intdigest(f"{kind} {path}\n{t}") - 2 ** 63)
    if heading:
        return [digest(_HEADING, text)]
    masked, numbers = re.subn(r"\d+", "0", text)
    if not numbers:
        return [digest(_PLAIN, text)]
    return [digest(_DIGITS, text), digest(_ANY_DIGITS, masked)]


def _page_tokens(pages: DataFrame) -> DataFrame:
    """``(host, path, kind, token, n, chars, room)``: in how many pages a token occurs, and its text there.

    ``room`` is the text of the article, or page, around a container.  A text
    that is missing from a page with its container is no template, so it is
    dropped as soon as one batch shows that.
    """
    def run(batches):
        for batch in bounded_slices(batches, "html"):
            found: dict[tuple, list[int]] = {}
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                page: dict[tuple, int] = {}
                around: dict[tuple[str, ...], int] = {(): 0}
                boxes: dict[str, tuple[str, ...]] = {}
                for path, text, heading in page_blocks(html or ""):
                    name, article = "/".join(path), _article_of(path)
                    boxes[name] = article
                    for root in {(), article}:
                        around[root] = around.get(root, 0) + len(text)
                    for key in [(_BOX, 0), *_text_tokens(name, text, heading)]:
                        page[name, *key] = page.get((name, *key), 0) + len(text)
                rows = [(k, chars, around[boxes[k[0]]]) for k, chars in page.items()]
                rows += [(("/".join(a), _ARTICLE, 0), chars, around[()]) for a, chars in around.items() if a]
                for key, chars, room in rows:
                    sums = found.setdefault((host, *key), [0, 0, 0])
                    sums[0] += 1
                    sums[1] += chars
                    sums[2] += room
            rows = [(*k, *v) for k, v in found.items() if k[2] >= _BOX or v[0] == found[k[0], k[1], _BOX, 0][0]]
            columns = zip(*rows) if rows else [[]] * 7
            kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["host", "path", "kind", "token", "n", "chars", "room"])

    return pages.select("host", "html").mapInArrow(
        run, "host string, path string, kind int, token long, n long, chars long, room long")


def page_templates(pages: DataFrame, least_pages: int = 3, least_share: float = 0.8) -> DataFrame:
    """``(host, template, articles)``: digests of each host's template texts, and paths of its articles.

    ``pages`` has ``host`` and ``html``.  A text is template if at least
    ``least_pages`` pages have its container and all of them have the text in
    it.  Texts that differ in numbers alone count as one where a container
    holds nothing else, and only there can a heading be template: articles
    often share headings such as "History" above texts of their own.  If a container with half of the text is mostly the
    same everywhere, the pages are copies of one article, and it stays.
    Articles hold ``least_share`` of their pages' text.
    """
    tokens = written(_page_tokens(pages).groupBy("host", "path", "kind", "token").agg(
        F.sum("n").alias("n"), F.sum("chars").alias("chars"), F.sum("room").alias("room"))
        .where((F.col("kind") >= _BOX) | (F.col("n") >= least_pages)), "page-tokens")
    boxes = tokens.where(F.col("kind") == _BOX).select("host", "path", "n", F.col("chars").alias("direct"), "room")
    of_kind = lambda *kinds: F.col("kind").isin(*kinds)
    shared = (tokens.where(F.col("kind") < _BOX).drop("room").join(boxes, ["host", "path", "n"])
              .groupBy("host", "path", "direct", "room").agg(
                  F.sum(F.when(of_kind(_PLAIN, _ANY_DIGITS, _HEADING), F.col("chars")).otherwise(0)).alias("same"),
                  F.collect_list(F.when(of_kind(_PLAIN, _DIGITS), F.col("token"))).alias("exact"),
                  F.collect_list(F.when(of_kind(_ANY_DIGITS, _HEADING), F.col("token"))).alias("loose"))
              .where("not (2 * direct >= room and 2 * same >= direct)")
              .select("host", F.when(F.col("same") == F.col("direct"), F.concat("exact", "loose"))
                      .otherwise(F.col("exact")).alias("texts"), F.lit(None).cast("string").alias("article")))
    articles = (tokens.where((F.col("kind") == _ARTICLE) & (F.col("chars") >= least_share * F.col("room")))
                .select("host", F.lit(None).cast("array<long>").alias("texts"), F.col("path").alias("article")))
    return shared.union(articles).groupBy("host").agg(
        F.flatten(F.collect_list("texts")).alias("template"), F.collect_list("article").alias("articles"))


def main_text(html: str, template: set[int], articles: set[str]) -> str:
    """The page's blocks outside the template, one per line; only those in its article if it has one."""
    blocks = page_blocks(html)
    roots = {a for a in (_article_of(path) for path, _, _ in blocks) if "/".join(a) in articles}
    root = roots.pop() if len(roots) == 1 else ()
    return "\n".join(text for path, text, heading in blocks if path[:len(root)] == root and not (
        template and any(t in template for _, t in _text_tokens("/".join(path), text, heading))))


def extract_text(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``(id, url, text)`` per row: the page's main text, empty if there is none.

    Null html counts as empty and a null url as a host of its own; repeated
    rows and ids are extracted one by one, and other columns are ignored.
    """
    rows = pages.select(id_col, "url", "html", host_of(F.col("url")).alias("host"))
    templates = page_templates(rows)

    def run(batches):
        for batch in bounded_slices(batches, "html"):
            texts = [main_text(html or "", set(template or ()), set(articles or ())) for html, template, articles in
                     zip(*(batch.column(c).to_pylist() for c in ("html", "template", "articles")))]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), batch.column("url"), pa.array(texts, pa.string())],
                                             [id_col, "url", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return (rows.join(templates, "host", "left").select(id_col, "url", "html", "template", "articles")
            .mapInArrow(run, f"{id_col} {kind}, url string, text string"))
