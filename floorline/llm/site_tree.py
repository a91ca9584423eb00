"""Main text of web pages, by the elements' importance over all pages of a site."""

from __future__ import annotations

import html
import re
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.llm.batches import map_columns, read_table
from floorline.session import materialize

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|textarea|noscript|iframe|svg|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/><]*)((?:"[^"]*"|'[^']*'|[^<>"'])*+)>|<[!?][^>]*>""", re.DOTALL | re.IGNORECASE)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main",
    "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# An element of the first kind ends an open one of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "button", "dialog", "menu"}
ASIDE_LABELS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar",
    "social", "sponsored", "subscribe", "widget",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold text rather than lay out a page; see _is_labelled.
TEXT_TAGS = HEADINGS | {"p", "li", "dt", "dd", "td", "th", "blockquote", "pre", "figcaption", "summary"}
MAIN_TAGS = {"article", "main"}
NEUTRAL, MAIN, ASIDE = 0, 1, 2
# Elements below this importance, 0 to 1, are taken off the page.
MIN_IMPORTANCE = 0.3
CONTENT_WEIGHT = 0.8
# What a declared article or main element adds to the importance of its inside.
MAIN_BONUS = 0.2


def _is_labelled(tag: str, labels: list[str]) -> bool:
    """Whether a class, id or role marks an aside.

    One word of a label is enough for a container ("sidebar-left"). An element
    of text needs a label of such words alone: "ad" or "social-share" mark an
    aside, "share-price" or "header-1" don't.
    """
    words = [set(re.split("[-_]", label)) for label in labels]
    if tag in TEXT_TAGS:
        return any(w <= ASIDE_LABELS - {"header"} for w in words)
    return any(w & ASIDE_LABELS for w in words)


def _join_sections(blocks: list[dict]) -> None:
    """Give each heading the node of the text under it, so that both stay or go together."""
    under = None
    for block in reversed(blocks):
        parent = block.pop("heading_in")
        block["counts"] = True
        if parent is None:
            under = block["node"]
        elif under and under.startswith(parent):
            block.update(node=under, counts=False)


def page_blocks(page: str) -> list[dict]:
    """The page's blocks of text in order: ``node`` (its path of tags and labels), ``style``, ``part`` and ``text``.

    A heading has the node of the text under it and doesn't count (``counts``)
    for that node's importance.

    Elements labelled as an aside are left out, except those around the page's
    article, or around its main element if it has no article: such a label
    speaks of the layout. Of several articles, those inside the fewest labelled
    elements count, so comments and teasers next to an article stay out.
    """
    blocks, texts, inline = [], [], []
    # Tag, path, part of the page, and the labelled elements around (their offsets in the page).
    open_tags: list[tuple[str, str, int, tuple[int, ...]]] = []
    declared: dict[str, list[tuple[int, ...]]] = {"article": [], "main": []}

    def close_block():
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            i = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] in BLOCKS), None)
            tag, path, part, around = ("", "", NEUTRAL, ()) if i is None else open_tags[i]
            parent = None if tag not in HEADINGS else open_tags[i - 1][1] if i else ""
            if part != ASIDE:
                blocks.append(({"node": path, "style": " ".join(inline), "part": part, "text": text,
                                "heading_in": parent}, around))
        texts.clear()
        inline.clear()

    def leave(at: int):
        if any(t[0] in BLOCKS for t in open_tags[at:]):
            close_block()
        del open_tags[at:]

    at = 0
    for match in TAG.finditer(page):
        texts.append(page[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if match[2]:
            found = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if found is not None:
                leave(found)
            continue
        if tag in BLOCKS:
            close_block()
            ended = CLOSES.get(tag, set()) | {"p"}
            found = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] in BLOCKS), None)
            if found is not None and open_tags[found][0] in ended:
                leave(found)
        else:
            inline.append(tag)
        if tag == "br":
            texts.append(" ")
        if tag in VOID:
            continue
        labels = " ".join("".join(filter(None, groups)) for groups in LABELS.findall(match[4])).lower().split()
        _, path, part, around = open_tags[-1] if open_tags else ("", "", NEUTRAL, ())
        labelled = _is_labelled(tag, labels)
        if part == ASIDE or tag in ASIDE_TAGS or tag == "header" and part != MAIN:
            part = ASIDE
        elif tag in MAIN_TAGS:
            part = MAIN
            if not (labelled and around):
                declared[tag].append(around)
        elif labelled and tag not in ("html", "body"):
            around += (match.start(),)
        open_tags.append((tag, f"{path}/{tag}" + "".join(f".{label}" for label in labels), part, around))
    texts.append(page[at:])
    close_block()
    found = declared["article"] or declared["main"]
    fewest = min(map(len, found), default=0)
    layout = {element for around in found if len(around) == fewest for element in around}
    kept = [block for block, around in blocks if layout.issuperset(around)]
    _join_sections(kept)
    return kept


def _dispersion(blocks: DataFrame, value: str) -> DataFrame:
    """Entropy of ``value`` over a node's occurrences, as a share of the most possible; 1 for a single occurrence."""
    total, n = F.sum("n"), F.col("n")
    return blocks.groupBy("host", "node", value).agg(F.count("*").alias("n"), F.max("part").alias("part")).groupBy(
        "host", "node").agg(F.when(total > 1, 1 - F.sum(n * F.ln(n)) / (total * F.ln(total))).otherwise(1.0).alias(value),
                            F.max("part").alias("part"))


def extract_texts(pages: DataFrame) -> DataFrame:
    """Main text per row of ``page_id, url, html``; a null page, or one without main text, has an empty one.

    All pages of a host form one tree of elements. An element's importance is
    the entropy of its content and of its presentation over the site: what
    looks and reads the same everywhere says little about a page. Elements of
    low importance go, inside a declared article too, which only adds to the
    importance; a heading stays with the text under it. Declared menus, adverts and the like always go. Copies of a
    page count once, so they don't remove its text.
    """
    def make():
        def convert(columns: dict) -> dict:
            return {name: columns[name] for name in ("row", "page_id", "url")} | {
                "host": [host_of(url) for url in columns["url"]],
                "blocks": [page_blocks(page or "") for page in columns["html"]]}

        return convert

    parsed = materialize(map_columns(
        pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "html"), make,
        "row long, page_id long, url string, host string, "
        "blocks array<struct<node: string, style: string, part: int, text: string, counts: boolean>>"), "pages")
    hashed = F.transform(F.filter("blocks", lambda b: b["counts"]), lambda b: F.struct(
        F.xxhash64(b["node"]).alias("node"), F.xxhash64(b["text"]).alias("text"), F.xxhash64(b["style"]).alias("style"),
        b["part"].alias("part")))
    pages_once = parsed.select("host", hashed.alias("blocks")).withColumn(
        "page", F.xxhash64(F.col("blocks.text"))).groupBy("host", "page").agg(F.first("blocks").alias("blocks"))
    tree = pages_once.select("host", F.inline("blocks"))
    importance = (CONTENT_WEIGHT * F.col("text") + (1 - CONTENT_WEIGHT) * F.col("style")
                  + F.when(F.col("part") == MAIN, MAIN_BONUS).otherwise(0.0))
    # Both lists are stored, so that Spark knows their size: short ones are broadcast, and the texts stay where they are.
    low = materialize(_dispersion(tree, "text").join(_dispersion(tree, "style").drop("part"), ["host", "node"]).where(
        importance < MIN_IMPORTANCE).select("host", "node"), "pages")
    nodes = parsed.select("row", "host", F.explode(F.array_distinct(F.transform(
        "blocks", lambda b: F.xxhash64(b["node"])))).alias("node"))
    cut = materialize(nodes.join(low, ["host", "node"]).groupBy("row").agg(F.collect_list("node").alias("cut")), "pages")
    kept = F.filter("blocks", lambda b: F.col("cut").isNull() | ~F.array_contains(
        F.coalesce("cut", F.array().cast("array<bigint>")), F.xxhash64(b["node"])))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return parsed.join(cut, "row", "left").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def host_of(url: str | None) -> str:
    """Host of an address in lower case; empty where there is none."""
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_texts(read_table(spark, data_dir, "pages"))
