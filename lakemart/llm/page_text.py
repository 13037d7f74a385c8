"""Main text of web pages: the article, without what a site puts around it.

Markup settles a part of it: navigation, forms, adverts and the like are left out. Then every
page is compared with the one of the same site whose address is nearest: pages made from one
template share its lines in the same order, so lines that a longest common subsequence of both
pages aligns are deleted. An article element keeps all its lines, whatever other pages have.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakemart.llm.numbering import numbered
from lakemart.llm.textbytes import arrow_rows
from lakemart.session import run_folder

SECTION_PAGES = 500
REACH = 2  # different pages looked at on each side
FEW_PLACES = 8
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?][^>]*>""", re.DOTALL)
LABELS = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "svg", "iframe", "noembed", "noframes", "xmp"}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
# Elements around an article, and controls.
AROUND = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "audio", "video", "canvas", "map"}
# Words in a class, id or role that name such parts.
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal|nav\w*|newsletter|"
    r"notice|pagination|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.IGNORECASE)
ARTICLE = {"article", "main"}


def parse(page: str) -> tuple[list[str], bool, list[str], list[int]]:
    """The blocks of text of a page's articles, or of the page if these have none; and whether they have any.

    Then all blocks, and the places among them of those outside the articles, if there are any.
    """
    blocks, within, words = [], [], []
    stack: list[tuple[str, bool, bool]] = []  # open elements: name, left out, in an article
    at = 0

    def flush() -> None:
        if text := " ".join(html.unescape("".join(words)).split()):
            blocks.append(text)
            within.append(bool(stack and stack[-1][2]))
        words.clear()

    while at < len(page):
        tag = MARKUP.search(page, at)
        end = tag.start() if tag else len(page)
        if not (stack and stack[-1][1]):
            words.append(page[at:end])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            flush()
        elif name == "br":
            words.append(" ")
        if tag[1]:
            if any(name == n for n, *_ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name in RAW:
            close = re.compile(f"</{re.escape(name)}(?![a-z0-9])[^>]*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            _, left_out, article = stack[-1] if stack else ("", False, False)
            names = " ".join("".join(m) for m in LABELS.findall(tag[3])) if tag[3] else ""
            article = article or name in ARTICLE or names == "main"
            left_out = (left_out or name in AROUND or name == "header" and not article
                        or name not in {"html", "body", *ARTICLE} and bool(names and AROUND_NAMES.search(names) or tag[3] and HIDDEN.search(tag[3])))
            if name in INLINE and not left_out:
                continue  # needs no end tag to end
            stack.append((name, left_out, article))
    flush()
    article = any(within)
    outside = [k for k, inside in enumerate(within) if not inside] if article else []
    return [block for block, inside in zip(blocks, within) if inside == article], article, blocks, outside


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Places in ``lines`` of a longest common subsequence with ``other``.

    The lengths of common subsequences with every start of ``other`` are one whole number for
    each line: a bit is 0 where the length grows. So a line costs a few additions, however
    often it is repeated. Only some of these numbers are kept; those between are computed
    again on the way back.
    """
    places = defaultdict(list)
    for place, line in enumerate(other):
        places[line].append(place)
    masks = {line: sum(1 << place for place in at) for line, at in places.items() if len(at) > FEW_PLACES}
    every, full = math.isqrt(len(lines)) + 1, (1 << len(other)) - 1

    def onward(lengths: int, start: int) -> list[int]:
        states = [lengths]
        for line in lines[start:start + every]:
            hit = lengths & (masks[line] if line in masks else sum(1 << place for place in places.get(line, ())))
            lengths = (lengths + hit | lengths - hit) & full
            states.append(lengths)
        return states

    marks = [full]
    for start in range(0, len(lines), every):
        marks.append(onward(marks[-1], start)[-1])
    found, column = set(), len(other)
    for block in range(len(marks) - 2, -1, -1):
        states = onward(marks[block], block * every)
        row = len(states) - 1
        while row and column:
            if states[row] >> column - 1 & 1:
                column -= 1
                continue
            row -= 1
            if states[row] >> column - 1 & 1:
                found.add(block * every + row)
                column -= 1
    return found


def common_start(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def template_lines(lines: list, sizes: list[int], nearest: list, others: list[list]) -> set[int]:
    """Places of the lines that a page has from its site's template: those it shares with the nearest page.

    Two versions of one text share most of it, as do short texts in one template. Then only
    blocks that most of the other pages nearby have too are taken for the template.
    """
    gone = shared_lines(lines, nearest)
    if 2 * sum(sizes[k] for k in gone) > sum(sizes):
        known = [set(other) for other in others]
        gone = {k for k in gone if 2 * sum(lines[k] in other for other in known) > len(known)}
    return gone


def main_text(blocks: list[str], nearest: list[str], others: list[list[str]]) -> str:
    """The blocks of a page without an article, less those of its site's template."""
    gone = template_lines(blocks, list(map(len, blocks)), nearest, others)
    return "\n".join(block for k, block in enumerate(blocks) if k not in gone)


def compare(rows: pa.Table) -> pa.Table:
    """Places of the lines that pages of one section lose. Pages of the sections beside it are there to be compared with."""
    pages = rows.sort_by("position").to_pylist()
    found = []
    for at, page in enumerate(pages):
        if page["guest"]:
            continue
        near = [other for k in range(1, REACH + 1) for step in (-k, k) if 0 <= at + step < len(pages)
                and (other := pages[at + step])["host"] == page["host"]]
        gone = set(page["outside"])
        if near:
            nearest = max(near, key=lambda other: common_start(page["path"], other["path"]))
            shared = template_lines(page["lines"], page["sizes"], nearest["lines"], [o["lines"] for o in near if o is not nearest])
            gone = gone & shared if page["article"] else shared
        if gone:
            found.append({"host": page["host"], "digest": page["digest"], "gone": sorted(gone)})
    return pa.Table.from_pylist(found, pa.schema({"host": pa.string(), "digest": pa.string(), "gone": pa.list_(pa.int32())}))


def lines_to_drop(pages: DataFrame) -> DataFrame:
    """The places (``gone``) of template lines in each different page of a host that has any.

    ``pages`` has ``host``, ``path``, ``digest``, ``article``, ``outside`` and, for each line, a hash and its
    length (``lines``, ``sizes``), so that no text is moved.

    Texts are numbered in the order of their addresses, and each section of that order sees
    a few texts beyond its ends, so no site is one task's work and the cuts change no result.
    """
    within = F.col("position") % SECTION_PAGES
    section = F.floor(F.col("position") / SECTION_PAGES)
    beside = F.when(within < REACH, section - 1).when(within >= SECTION_PAGES - REACH, section + 1)
    placed = numbered(pages, [F.col("host"), F.col("path"), F.col("digest")])
    dealt = placed.select("*", F.explode(F.array_compact(F.array(section, beside))).alias("section"))
    return (dealt.withColumn("guest", F.col("section") != section).drop("total")
            .groupBy("section").applyInArrow(compare, "host string, digest string, gone array<int>"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page in ``pages`` (page_id, url, html).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. White space within a block
    becomes one blank, blocks are joined by a line feed; a page without text, or a null
    one, has an empty text. The nearest page is the neighbour in the order of addresses
    that shares the longer start with it, within one host. Pages of equal text count as one.
    Text beside an article stays if it is the page's own, as a headline above it may be. A page
    without an address or neighbours is compared with none; if it has an article, that is its text.
    """
    address = [F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    rows = pages.select(F.col("page_id").cast("long"), "url", F.lower(address[0]).alias("host"), address[1].alias("path"), "html")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, articles, places = [], [], []
            for page in batch["html"]:
                _, article, blocks, outside = parse(page.as_py() or "")
                texts.append("\n".join(blocks))
                articles.append(article)
                places.append(outside)
            yield arrow_rows(**{name: batch[name] for name in ("page_id", "url", "host", "path")},
                             text=pa.array(texts, pa.string()), article=pa.array(articles, pa.bool_()),
                             outside=pa.array(places, pa.list_(pa.int32())))

    folder = f"{run_folder(pages.sparkSession, 'pages')}/texts"
    rows.mapInArrow(read, "page_id long, url string, host string, path string, text string, article boolean, outside array<int>").write.parquet(folder)
    digest = F.sha2("text", 256)
    digest = F.when(F.col("article"), F.concat_ws(",", digest, F.col("outside").cast("array<string>"))).otherwise(digest)
    texts = pages.sparkSession.read.parquet(folder).withColumn("digest", digest)
    alone = (F.col("host") == "") | (F.col("text") == "")
    lines = F.split("text", "\n")
    hashed = texts.where(~alone).select("host", "path", "digest", "article", "outside", F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
                                        F.transform(lines, lambda line: F.char_length(line)).alias("sizes"))
    same = [F.any_value(name).alias(name) for name in ("article", "outside", "lines", "sizes")]
    # Stored, so that Spark knows its size: most sites leave little to drop, and texts are then not shuffled.
    lines_to_drop(hashed.groupBy("host", "digest").agg(F.min("path").alias("path"), *same)).write.parquet(f"{folder}-dropped")
    dropped = pages.sparkSession.read.parquet(f"{folder}-dropped")
    gone = F.coalesce("gone", F.when(alone, F.col("outside")), F.array().cast("array<int>"))
    kept = F.array_join(F.filter(lines, lambda line, place: ~F.array_contains("__gone", place)), "\n")
    result = texts.join(dropped, ["host", "digest"], "left").withColumn("__gone", gone)
    result = result.select("page_id", "url", F.when(F.size("__gone") > 0, kept).otherwise(F.col("text")).alias("text"))
    return result.withColumn("n_chars", F.char_length("text").cast("long"))
