"""Main text of web pages, by paths on which the pages of a host agree.

Each page scores its containers by the unlinked text they hold and names them by their path of tags
and classes. Pages of one host vote for paths; the winning path then marks the article on all of
them, also on pages where a long menu or notice would have won. Headlines, leads and further sections
often stand beside that container, so the text around it is taken too, as far as the host's pages
usually have some.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.texts import map_chunks, read
from innkeep.llm.urls import url_parts

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template svg math".split())
CONTAINERS = frozenset("body main article section div td".split())
BLOCKS = CONTAINERS | frozenset("""address blockquote center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    header hr li ol p pre summary table tbody tfoot th thead tr ul""".split())
PROSE = frozenset("p blockquote h1 h2 h3 h4 h5 h6".split())
ASIDE = frozenset("nav aside footer form button select dialog menu head".split())
# First or last words of a class, id or role that mark what is not part of an article,
ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog disqus footer header masthead menu modal nav navbar navigation newsletter notice
    popup promo promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# unless another word says that the name only tells a state,
STATES = frozenset("has no with without is not enabled disabled on off open closed visible active".split())
# and words that mark it even where it holds most of a page's text.
NEVER_MAIN = frozenset("comment comments disqus consent cookie cookies menu nav navbar navigation".split())
MAIN_SHARE = 2 / 3  # of a page's text: an element that holds more is its main part, whatever its name
OWN_SHARE = 0.1  # of the text at a page's own best path: where the host's path has less, the own one counts


class Block(NamedTuple):
    text: str
    container: int
    linked: int  # characters inside links
    tag: str  # innermost element that makes a block


class Page(NamedTuple):
    paths: list[str]  # containers' codes: hashes of the tags and names from the root down
    tags: list[str]
    parents: list[int]
    blocks: list[Block]


def aside_words(names: str) -> set[str]:
    """Words in a lower-case class, id or role list that mark menus, notices and the like."""
    found = set()
    for name in names.split():
        parts = [p for p in re.split(r"[^a-z]+", name) if p]
        if parts and STATES.isdisjoint(parts):
            found.update(ASIDE_NAMES.intersection((parts[0], parts[-1])))
    return found


def _main_parts(blocks: list[Block], asides: list[int], within: list[int]) -> list[Block]:
    """Blocks outside all elements left out by name, but for those that hold most of the page.

    ``within`` names each block's innermost such element, and ``asides`` each one's own; 0 is none.
    """
    held = [0] * len(asides)
    for block, aside in zip(blocks, within):
        held[aside] += len(block.text)
    total = sum(held)
    for aside in range(len(asides) - 1, 0, -1):
        held[asides[aside]] += held[aside]
    kept = [True]
    for aside in range(1, len(asides)):
        kept.append(kept[asides[aside]] and held[aside] > MAIN_SHARE * total)
    return [block for block, aside in zip(blocks, within) if kept[aside]]


def parse(source: str) -> Page:
    """Blocks of text outside menus, notices and the like, and the containers they stand in.

    Unclosed elements end with their parent, stray end tags are ignored, and a page may stop anywhere.
    Time and memory grow with the page's length, however deeply its elements are nested.
    """
    paths, tags, parents, blocks, asides, within = [""], [""], [-1], [], [-1], []
    stack: list[tuple[str, int, int, str]] = [("", 0, 0, "")]  # tag, container, element left out by name (-1: for good), block
    still_open = Counter()
    pieces: list[str] = []
    linked, at, in_link = 0, 0, False

    def flush() -> None:
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            blocks.append(Block(text, stack[-1][1], linked, stack[-1][3]))
            within.append(max(stack[-1][2], 0))
        pieces.clear()
        linked = 0

    while at <= len(source):
        mark = MARKUP.search(source, at)
        end = mark.start() if mark else len(source)
        if end > at and stack[-1][2] >= 0:
            piece = html.unescape(source[at:end])
            pieces.append(piece)
            linked += len(piece) * in_link
        if not mark or mark.end() == len(source):
            break
        at = mark.end()
        if not (tag := (mark[2] or "").lower()):
            continue
        if tag in BLOCKS or tag in ASIDE:
            flush()
        elif tag == "br":
            pieces.append(" ")
        if tag == "a":
            in_link = not mark[1]
        if mark[1]:
            for depth in range(len(stack) - 1, 0, -1) if still_open[tag] else ():
                if stack[depth][0] == tag:
                    still_open.subtract(entry[0] for entry in stack[depth:])
                    del stack[depth:]
                    break
                if stack[depth][0] in CONTAINERS and tag not in BLOCKS | ASIDE:
                    break
        elif tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
            at = close.end() if close else len(source)
        elif tag not in VOID and not mark[3].endswith("/"):
            if stack[-1][0] == "p" == tag:
                stack.pop()
                still_open["p"] -= 1
            _, container, aside, block = stack[-1]
            names = " ".join(a or b or c for a, b, c in NAMES.findall(mark[3])).lower() if mark[3] else ""
            if tag not in ("html", "body", "main") and aside >= 0:
                inner = tag == "header" and (still_open["article"] or still_open["main"])
                words = aside_words(names) if names and not inner else ()
                if tag in ASIDE - {"form"} or tag == "header" and not inner or mark[3] and HIDDEN.search(mark[3]):
                    aside = -1
                elif words or tag == "form":
                    if tag in BLOCKS | ASIDE and NEVER_MAIN.isdisjoint(words):
                        asides.append(aside)
                        aside = len(asides) - 1
                    else:
                        aside = -1
            if tag in CONTAINERS:
                name = f"{paths[container]}/{tag}" + "".join("." + re.sub(r"\d+", "#", n) for n in sorted(names.split()))
                paths.append(xxhash.xxh3_64_hexdigest(name))
                tags.append(tag)
                parents.append(container)
                container = len(paths) - 1
            stack.append((tag, container, aside, tag if tag in BLOCKS else block))
            still_open[tag] += 1
    flush()
    return Page(paths, tags, parents, _main_parts(blocks, asides, within))


def path_scores(page: Page) -> dict[str, float]:
    """Share of the page's unlinked text by path; a container's parent gets half of its share."""
    scores: dict[str, float] = {}
    for block in page.blocks:
        weight, container = max(len(block.text) - 2 * block.linked, 0), block.container
        for part in (1.0, 0.5):
            if container >= 0:
                scores[page.paths[container]] = scores.get(page.paths[container], 0) + weight * part
                container = page.parents[container]
    total = sum(scores.values())
    return {path: score / total for path, score in scores.items()} if total else {}


def article_tops(page: Page) -> dict[str, str]:
    """For every path the highest one above it that adds text outside links.

    An ``article`` or ``main`` bounds what belongs to the paths inside it.
    """
    held = [0] * len(page.paths)
    for block in page.blocks:
        held[block.container] += len(block.text) if len(block.text) > 2 * block.linked else 0
    for k in range(len(held) - 1, 0, -1):
        held[page.parents[k]] += held[k]
    below: dict[str, int] = {}
    for path, size in zip(page.paths, held):
        below[path] = below.get(path, 0) + size
    tops, bounded = {}, []
    for path, tag, parent in zip(page.paths, page.tags, page.parents):
        above = page.paths[parent] if parent >= 0 else path
        marked = tag in ("article", "main")
        bounded.append(marked or parent >= 0 and bounded[parent])
        if parent < 0 or marked and not bounded[parent]:
            tops[path] = path
        elif tops[above] != above or below[path] < below[above]:
            tops[path] = tops[above]
        else:
            tops[path] = path
    return tops


def text_below(page: Page, path: str, top: str) -> str:
    """Blocks inside the containers with this path, and those around it below ``top`` but for lists of links.

    They come in page order, one a line.
    """
    inside, around = [], []
    for own, parent in zip(page.paths, page.parents):
        inside.append(own == path or parent >= 0 and inside[parent])
        around.append(own == top or parent >= 0 and around[parent])
    return "\n".join(b.text for b in page.blocks if inside[b.container] or around[b.container] and (b.tag in PROSE or len(b.text) > 2 * b.linked))


def page_text(page: Page, path: str | None, top: str | None) -> str:
    """Text at the host's path, or at the page's own best one where the host's holds next to nothing."""
    text = text_below(page, path, top) if path is not None else ""
    own = path_scores(page)
    best = max(own, key=lambda p: (own[p], p), default=path)
    if best == path:
        return text
    other = text_below(page, best, article_tops(page)[best])
    return other if len(text) < OWN_SHARE * len(other) else text


def main_text(pages: DataFrame) -> DataFrame:
    """Article text of every page.

    Takes ``page_id``, ``url`` and ``html``; returns ``page_id``, ``url``, ``text`` and ``n_chars``. A
    page with next to nothing at the host's winning path, such as one with a rarer template, uses its own
    best one. Pages without an address vote together. A missing or empty page gives an empty text. Other
    columns are ignored, and rows that share a ``page_id`` are separate pages.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("host", url_parts(F.col("url"))[0])

    def votes(rows: pa.RecordBatch) -> dict:
        out = []
        for host, source in zip(rows["host"].to_pylist(), rows["html"].to_pylist()):
            page = parse(source)
            tops = article_tops(page)
            out += [(host, path, tops[path], score) for path, score in path_scores(page).items()]
        return {name: [x[k] for x in out] for k, name in enumerate(("host", "path", "top", "score"))}

    winners = (map_chunks(pages.select("host", "html"), "html", votes, "host string, path string, top string, score double")
               .groupBy("host", "path", "top").agg(F.sum("score").alias("score"))
               .groupBy("host", "path").agg(F.sum("score").alias("score"), F.max(F.struct(F.round("score", 6).alias("score"), "top"))["top"].alias("top"))
               .groupBy("host").agg(F.max(F.struct(F.round("score", 6).alias("score"), "path", "top")).alias("best"))
               .select("host", "best.path", "best.top"))

    def extract(rows: pa.RecordBatch) -> dict:
        texts = [page_text(parse(source), path, top) for source, path, top in zip(*(rows[c].to_pylist() for c in ("html", "path", "top")))]
        return {"page_id": rows["page_id"], "url": rows["url"], "text": texts, "n_chars": [len(t) for t in texts]}

    return map_chunks(pages.join(winners, "host", "left"), "html", extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read(spark, data_dir, "pages"))
