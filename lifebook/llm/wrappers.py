"""Main text of web pages, by inferring the template (wrapper) that the pages of a host share.

A page becomes a tree of its containers, with a text slot wherever blocks of
text stand between them.  Aligning the trees of a host's pages level by level
gives a regular expression without unions: what all pages have stays as it is,
what some lack becomes optional, and what differs in number becomes a repeated
group.  Each slot and container of the wrapper gathers how much text it holds,
how much of that is links, and whether it says the same on every page.  From
that, and from its tags and names, follows which parts hold the article; each
page is then aligned with the wrapper of its host and read there.

Merging wrappers gives a wrapper, so every page takes part, within tasks first
and then per host, and no task ever holds the pages of a host.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.llm.shared import output_batch, text_slices
from lifebook.operators.joins import small_side
from lifebook.sources.storage import saved

HOSTS = 2_000            # wrappers that a task holds before it hands them on
SEQUENCE = 12            # parts of a container that are told apart by place; longer ones are a repeated group
GROUP = 100              # kinds of parts in a repeated group that are told apart by name
BROADCAST_HOSTS = 20_000

CONTAINERS = set("article aside body center details dialog div dl fieldset footer form header main menu nav ol section table ul".split())
BLOCKS = CONTAINERS | set("address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li p pre "
                          "summary tbody tfoot thead tr".split())
# elements whose content is no text, or no markup
UNREAD = "script|style|title|textarea|iframe|noscript|noembed|noframes|template|select|button|svg|object|canvas|audio|video"
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BESIDE = set("aside dialog footer form menu nav".split())
# words in the names of parts that stand beside the article
BESIDE_NAMES = set("ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments "
                   "consent cookie cookies copyright disqus footer gdpr login menu modal nav navbar navigation newsletter "
                   "notice notices notification pager pagination popup promo promotion recommended related search share "
                   "sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split())
HEADER_NAMES = set("header masthead topbar".split())
MAIN_NAMES = set("article content entry main post story".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?][^>]*>?|<[a-zA-Z][^>]*>?", re.S)
_UNREAD = re.compile(rf"(?:{UNREAD})\Z", re.I)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

SLOT = "#"


class Part:
    """A container or text slot, of a page or of a wrapper.

    ``seen`` has up to three different pages with the part, ``same`` the
    checksum of its text if that is the same on all of them.
    """

    __slots__ = ("key", "parts", "group", "size", "links", "heading", "seen", "same", "blocks", "keep")

    def __init__(self, key: str):
        self.key, self.parts, self.group = key, [], False
        self.size = self.links = 0
        self.heading, self.seen, self.same, self.blocks, self.keep = False, (), 0, [], True

    @property
    def tag(self) -> str:
        return self.key.split(" ", 1)[0]

    @property
    def names(self) -> set[str]:
        return set(self.key.split(" ")[1:])


# ---------------------------------------------------------------- pages as trees

def page_tree(page: str) -> Part:
    """The containers of a page with the text blocks in their slots, each as (text, letters in links, tag).

    End tags without a start are ignored and missing ones implied, so broken
    markup costs no text.
    """
    root = Part("page")
    open_parts, closed_by = [root], [""]
    texts: list[str] = []
    linked = link_from = 0
    in_link, block = False, ""

    def end_block() -> None:
        nonlocal linked, link_from
        if texts:
            text = " ".join("".join(texts).split())
            texts.clear()
            if text:
                parts = open_parts[-1].parts
                if not parts or parts[-1].key != SLOT:
                    parts.append(Part(SLOT))
                parts[-1].blocks.append((text, min(linked, len(text)), block))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        text = html.unescape(text) if "&" in text else text
        texts.append(text)
        if in_link:
            linked += len(text.strip())

    at, size = 0, len(page)
    while at < size:
        found = _MARKUP.search(page, at)
        if not found:
            add(page[at:])
            break
        if found.start() > at:
            add(page[at: found.start()])
        at = found.end()
        tag = found[2]
        if not tag:
            continue
        tag = tag.lower()
        if found[1]:
            if tag == "a":
                in_link = False
            elif tag in BLOCKS:
                end_block()
                block = ""
            elif tag in ("td", "th"):
                texts.append(" ")
            if tag in closed_by:
                end_block()
                while closed_by.pop() != tag:
                    open_parts.pop()
                open_parts.pop()
            continue
        if _UNREAD.match(tag):
            if not found[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else size
            continue
        if tag == "a":
            in_link = True
        elif tag in ("br", "td", "th"):
            texts.append(" ")
        if tag in BLOCKS:
            end_block()
            block = tag
            if closed_by[-1] in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") and (closed_by[-1] != "li" or tag == "li"):
                closed_by.pop()  # a named paragraph or item ends where the next begins
                open_parts.pop()
        named = ""
        if found[3] and tag != "body":
            words = {w.lower() for x in _NAMED.finditer(found[3]) for w in _WORD.findall(x[1] or x[2] or x[3] or "")}
            named = " ".join(sorted(words))
        if tag in CONTAINERS and tag != "body" or named and tag not in VOID and not BESIDE_NAMES.isdisjoint(named.split(" ")):
            end_block()
            part = Part(f"{tag} {named}" if named else tag)
            open_parts[-1].parts.append(part)
            open_parts.append(part)
            closed_by.append(tag)
    end_block()
    return root


def measured(part: Part, page: int) -> Part:
    """Fill in what a wrapper gathers, from the blocks of one page, bottom up."""
    same = 0
    if part.key == SLOT:
        for text, linked, tag in part.blocks:
            part.size += len(text)
            part.links += linked
            part.heading |= tag == "h1"
            same = zlib.crc32(text.encode("utf-8", "replace"), same)
    for inner in part.parts:
        measured(inner, page)
        part.size += inner.size
        part.links += inner.links
        part.heading |= inner.heading
        same = zlib.crc32(b"%d" % (inner.same or 0), same)
    part.seen, part.same = (page,), same
    return part


# ---------------------------------------------------------------- wrappers

def matches(a: list[Part], b: list[Part]) -> list[tuple[int, int]]:
    """The longest alignment of parts with equal keys, as pairs of places."""
    if [p.key for p in a] == [p.key for p in b]:
        return [(k, k) for k in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = 1 + best[i + 1][j + 1] if a[i].key == b[j].key else max(best[i + 1][j], best[i][j + 1])
    pairs, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if a[i].key == b[j].key:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return pairs


def merge(a: Part, b: Part) -> Part:
    """The wrapper of what two parts (of pages or of wrappers) have in common and apart."""
    a.same = a.same if a.same == b.same else None
    a.size, a.links, a.heading = a.size + b.size, a.links + b.links, a.heading or b.heading
    a.seen = tuple(sorted({*a.seen, *b.seen})[:3])
    if a.group or b.group:
        a.parts, a.group = a.parts + b.parts, True
        return grouped(a)
    pairs = matches(a.parts, b.parts)
    if len(pairs) == len(a.parts) == len(b.parts):
        for i, j in pairs:
            merge(a.parts[i], b.parts[j])
        return a
    out: list[Part] = []

    def differing(parts: list[Part]) -> None:
        for part in parts:
            if out and out[-1].key == part.key:  # one more of the same: repeated
                merge(out[-1], part)
            else:
                out.append(part)  # optional

    i = j = 0
    for x, y in [*pairs, (len(a.parts), len(b.parts))]:
        differing(a.parts[i:x])
        differing(b.parts[j:y])
        if x < len(a.parts):
            out.append(merge(a.parts[x], b.parts[y]))
        i, j = x + 1, y + 1
    a.parts = out
    return grouped(a)


def grouped(part: Part) -> Part:
    """Turn a long sequence of parts into one repeated group of optional parts, one for each key."""
    if not part.group and len(part.parts) <= SEQUENCE:
        return part
    part.group = True
    kinds: dict[str, Part] = {}
    for inner in part.parts:
        if inner.key in kinds:
            merge(kinds[inner.key], inner)
        else:
            kinds[inner.key] = inner
    if len(kinds) > GROUP:  # names that differ from page to page
        plain: dict[str, Part] = {}
        for inner in kinds.values():
            inner.key = inner.tag if BESIDE_NAMES.isdisjoint(inner.names) else inner.key
            if inner.key in plain:
                merge(plain[inner.key], inner)
            else:
                plain[inner.key] = inner
        kinds = plain
    part.parts = list(kinds.values())
    return part


def page_wrapper(tree: Part, page: int) -> Part:
    """A page as the wrapper of itself."""
    def fold(part: Part) -> None:
        for inner in part.parts:
            fold(inner)
        grouped(part)
    measured(tree, page)
    fold(tree)
    return tree


def packed(part: Part) -> list:
    return [part.key, int(part.group), part.size, part.links, int(part.heading), part.seen, part.same, [packed(p) for p in part.parts]]


def unpacked(row: list) -> Part:
    part = Part(row[0])
    part.group, part.size, part.links, part.heading = bool(row[1]), row[2], row[3], bool(row[4])
    part.seen, part.same, part.parts = tuple(row[5]), row[6], [unpacked(p) for p in row[7]]
    return part


# ---------------------------------------------------------------- which parts hold the article

def _own(part: Part) -> int:
    return part.size - part.links


def _has_main(part: Part) -> bool:
    return any(p.tag == "main" or _has_main(p) for p in part.parts)


def _beside(part: Part, within: Part, whole: int) -> bool:
    """Whether a container stands beside the text by its tag or names.

    One that holds most of the host's text and its main heading is the frame of
    the article, whatever it is called.
    """
    if _own(part) * 2 > whole and (part.heading or _has_main(part)):
        return False
    header = part.tag == "header" or not HEADER_NAMES.isdisjoint(part.names)
    return (part.tag in BESIDE or not BESIDE_NAMES.isdisjoint(part.names)
            or header and within.tag != "article" and not within.names & MAIN_NAMES)


def _article(part: Part, whole: int) -> list[Part]:
    """The outermost parts marked as the article below ``part``, by tag if any are, else by name."""
    found = {"article": [], "main": [], "named": []}

    def look(inner: Part, within: Part) -> None:
        for p in inner.parts:
            if p.key == SLOT or _beside(p, within, whole):
                continue
            kind = p.tag if p.tag in found else "named" if p.names & MAIN_NAMES else None
            if kind:
                found[kind].append(p)
            if kind != "article":
                look(p, p)

    look(part, part)
    for kind in ("article", "main"):
        if sum(map(_own, found[kind])) * 2 > _own(part):
            return found[kind]
    # of nested names the outermost that has most of the text
    return next(([p] for p in found["named"] if _own(p) * 2 > _own(part)), [])


def decide(wrapper: Part) -> Part:
    """Mark which parts of a wrapper to keep."""
    whole = _own(wrapper)
    article = _article(wrapper, whole)

    def mark(part: Part, keep: bool, within: Part) -> None:
        inside = keep or part in article
        if part.key != SLOT and part is not wrapper:
            if _beside(part, within, whole):
                inside = False
            # the same words on different pages are part of the template
            elif len(part.seen) > 2 and part.same is not None and part.size * 10 < wrapper.size and not part.heading:
                inside = False
            elif not article and part.links * 2 > part.size:
                inside = False
        part.keep = inside
        for p in part.parts:
            mark(p, inside, part if part.key != SLOT else within)

    mark(wrapper, not article, wrapper)
    if article and not any(p.heading for p in article):
        _keep_title(wrapper, whole)
    return wrapper


def _keep_title(part: Part, whole: int) -> None:
    """Keep a main heading that stands before the article and not in it."""
    for p in part.parts:
        if p.key == SLOT:
            p.keep |= p.heading and (p.same is None or len(p.seen) < 3)
        elif not _beside(p, part, whole):
            _keep_title(p, whole)


def read_blocks(page: Part, wrapper: Part) -> list[str]:
    """The text blocks of a page that lie in kept parts of the wrapper, in order."""
    out: list[str] = []

    def read(part: Part, like: Part) -> None:
        if like.group or len(part.parts) > SEQUENCE:
            kinds = {p.key: p for p in like.parts}
            place = [kinds.get(p.key) or kinds.get(p.tag) for p in part.parts]
        else:
            place = [None] * len(part.parts)
            for i, j in matches(part.parts, like.parts):
                place[i] = like.parts[j]
            for k, p in enumerate(part.parts):  # one of a repeated group
                if place[k] is None:
                    place[k] = next((q for q in like.parts if q.key == p.key), None)
        for p, q in zip(part.parts, place):
            if q is None:
                q = Part(p.key)
                q.keep = like.keep and (p.key == SLOT or not _beside(p, part, p.size))
            if p.key == SLOT:
                if q.keep:
                    out.extend(text for text, _, _ in p.blocks)
            else:
                read(p, q)

    read(page, wrapper)
    return out


def main_text(page: str, wrapper: Part) -> str:
    """The article of a page under its host's wrapper; a page that has nothing there is read by itself."""
    tree = page_tree(page)
    blocks = read_blocks(tree, wrapper)
    if not blocks and tree.parts:
        blocks = read_blocks(page_tree(page), decide(page_wrapper(tree, 0)))
    return "\n\n".join(blocks)


# ---------------------------------------------------------------- Spark

def host(url: str = "url"):
    """The host of an address, in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Part] = {}

    def release() -> pa.RecordBatch:
        rows = output_batch({"host": (list(held), pa.string()), "wrapper": ([json.dumps(packed(w)) for w in held.values()], pa.string())})
        held.clear()
        return rows

    for part in text_slices(batches, "html"):
        for name, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
            if not page:
                continue
            wrapper = page_wrapper(page_tree(page), zlib.crc32(page.encode("utf-8", "replace")))
            held[name] = merge(held[name], wrapper) if name in held else wrapper
        if len(held) > HOSTS:
            yield release()
    yield release()


def _joined(rows: pd.DataFrame) -> pd.DataFrame:
    """One wrapper of several of the same host."""
    wrappers = map(unpacked, map(json.loads, sorted(rows["wrapper"])))
    whole = next(wrappers)
    for wrapper in wrappers:
        whole = merge(whole, wrapper)
    return pd.DataFrame({"host": rows["host"].iloc[:1], "share": [0], "wrapper": [json.dumps(packed(whole))]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of every host from all its pages (host, html): host, wrapper.

    Tasks hand on one wrapper per host; those of a host are merged in shares first and then together.
    """
    columns = "host string, share int, wrapper string"
    parts = pages.select("host", "html").mapInArrow(_page_wrappers, "host string, wrapper string")
    shares = parts.select("host", (F.abs(F.xxhash64("wrapper")) % 16).cast("int").alias("share"), "wrapper")
    for key in (["host", "share"], ["host"]):
        shares = shares.groupBy(*key).applyInPandas(_joined, columns)
    return shares.select("host", "wrapper")


@lru_cache(maxsize=256)
def _decided(wrapper: str) -> Part:
    return decide(unpacked(json.loads(wrapper)))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "html"):
        texts = [main_text(page, _decided(wrapper)) if page else ""
                 for page, wrapper in zip(part.column("html").to_pylist(), part.column("wrapper").to_pylist())]
        yield output_batch({"row": (part.column("row"), part.schema.field("row").type), "text": (texts, pa.string())})


def main_texts(pages: DataFrame, address: str = "url", markup: str = "html") -> DataFrame:
    """Add ``text``, the article of each page, to the other columns of ``pages``; the markup is left out.

    Blocks are separated by an empty line and have single blanks inside.  A
    null or empty page has an empty text.  Pages without an address are treated
    as one host, repeated pages count once as evidence for a template, and a
    column named ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (markup, "text")]
    rows = pages.select(F.struct(*kept).alias("row"), host(address).alias("host"), F.col(markup).alias("html"))
    wrappers = small_side(saved(infer_wrappers(rows), "wrappers"), BROADCAST_HOSTS)
    schema = rows.select("row").schema.add("text", "string")
    return rows.join(wrappers, "host", "left").select("row", "html", "wrapper").mapInArrow(_texts, schema).select("row.*", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every stored page: page_id, url, text and its length in letters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return main_texts(pages).withColumn("n_chars", F.length("text").cast("long"))
