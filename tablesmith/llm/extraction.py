"""Main text of web pages.

Markup settles most of a page: what stands in an article or main element is
content; menus, footers, forms, adverts and the like are not.  The rest, loose
blocks that no element vouches for, is judged by repetition within the host.

The words around the main elements of a host's pages form one long stream.
Its suffix array is built as a Spark table: every suffix, cut to the shortest
run that counts, is a key, and equal keys meet in an aggregation however many
pages a host has.  Runs that start alike on several pages with
different main text are boilerplate; loose blocks keep the words that no such
run covers.  An article under several URLs, or a quotation, stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..sources.tables import read_table
from ..workspace import materialize
from .url_filters import split_url

#: The fewest words of a repeated run.
RUN_WORDS = 8
#: The fewest pages with different main text that make a run boilerplate.
RUN_PAGES = 5

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_CONTAINERS = frozenset("article aside blockquote dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
_BLOCKS = _CONTAINERS | frozenset("address body caption center dd details dt figcaption h1 h2 h3 h4 h5 h6 head hr html legend li option p pre select summary tbody td tfoot th thead tr".split())
_ASIDE = frozenset("aside dialog footer form menu nav".split())
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Names in the class, id or role of elements that hold no main text.
_ASIDE_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split())

#: Those of them that never name a layout around the main text.
_NEVER_MAIN = frozenset("ad ads advert advertisement adverts comment comments disqus related sponsor sponsored".split())

#: MARKED is text beside the main text, but an article within counts.
MAIN, LOOSE, ASIDE, MARKED = range(4)


def _zone(tag: str, attributes: str, outer: int) -> int:
    """What kind of text an element holds, by its name and its marks."""
    if outer == ASIDE or tag in _ASIDE or (tag == "header" and outer != MAIN):
        return ASIDE
    if tag in ("article", "main"):
        return MAIN
    names = {name for m in _NAMED.finditer(attributes or "") for name in (m[1] or m[2] or m[3] or "").lower().split()}
    if not _NEVER_MAIN.isdisjoint(names):
        return ASIDE
    return outer if _ASIDE_NAMES.isdisjoint(names) else MARKED


def read_blocks(html: str | None) -> list[tuple[int, str]]:
    """(zone, text) of the page's blocks in order, with references decoded and
    white space made single.  Unclosed elements end with the page."""
    blocks: list[tuple[int, str]] = []
    held: list[str] = []
    open_elements: list[tuple[str, int]] = []
    n_open = Counter()  # by tag, so that a closing tag without an opening one costs nothing
    zone, at, html = LOOSE, 0, html or ""

    def end_block() -> None:
        if text := " ".join(unescape("".join(held)).split()):
            blocks.append((zone, text))
        held.clear()

    for m in _MARKUP.finditer(html):
        held.append(html[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            held.append(" ")
        if tag not in _BLOCKS:
            continue
        end_block()
        if tag in _CONTAINERS:
            if not m["close"]:
                open_elements.append((tag, zone))
                n_open[tag] += 1
                zone = _zone(tag, m["attributes"], zone)
            elif n_open[tag]:
                while True:
                    name, zone = open_elements.pop()
                    n_open[name] -= 1
                    if name == tag:
                        break
    held.append(html[at:])
    end_block()
    return blocks


def _runs(words: list[str], host: str, run_words: int) -> list[int]:
    """Keys of the stream's suffixes, each cut to ``run_words`` words."""
    return [xxhash.xxh3_64_intdigest("\x00".join([host, *words[i : i + run_words]])) - (1 << 63) for i in range(len(words) - run_words + 1)]


def _contents(blocks: list[tuple[int, str]]) -> list[int]:
    """For every block a hash of the main text beside it: that of the main
    elements, or else the longest other loose block."""
    digest = lambda text: xxhash.xxh3_64_intdigest(text) - (1 << 63)
    if main := "\n".join(text for zone, text in blocks if zone == MAIN):
        return [digest(main)] * len(blocks)
    longest = sorted((i for i, (zone, _) in enumerate(blocks) if zone == LOOSE), key=lambda i: (-len(blocks[i][1]), blocks[i][1]))
    first, second = (digest(blocks[i[0]][1]) if i else 0 for i in (longest[:1], longest[1:2]))
    return [second if longest and i == longest[0] else first for i in range(len(blocks))]


def extract_text(html: str | None, covered: list[int] | None = None, run_words: int = RUN_WORDS) -> str:
    """The page's main text.  ``covered`` lists where repeated runs start in
    the stream of words outside the main elements."""
    hidden = {i for start in covered or () for i in range(start, start + run_words)}
    kept, at = [], 0
    for zone, text in read_blocks(html):
        if zone == MAIN:
            kept.append(text)
            continue
        words = text.split(" ")
        if zone == LOOSE and (left := " ".join(w for i, w in enumerate(words, at) if i not in hidden)):
            kept.append(left)
        at += len(words)
    return "\n\n".join(kept)


def repeated_runs(pages: DataFrame, url_col: str, html_col: str, run_words: int = RUN_WORDS, run_pages: int = RUN_PAGES) -> DataFrame:
    """page and covered (starts of the repeated runs that touch its loose
    blocks) for every page that has any; ``page`` is the hash of URL and HTML."""
    fields = ["page", "key", "start", "loose", "content"]

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                rows = []
                for page, url, html in zip(*(c.to_pylist() for c in batch.slice(part, 256).columns)):
                    words, loose, beside = [], [], []
                    blocks = read_blocks(html)
                    for (zone, text), content in zip(blocks, _contents(blocks)):
                        if zone != MAIN:
                            more = text.split(" ")
                            words += more
                            loose += [zone == LOOSE] * len(more)
                            beside += [content] * len(more)
                    rows += [(page, key, i, any(loose[i : i + run_words]), beside[i]) for i, key in enumerate(_runs(words, split_url(url)[0], run_words))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int64()))], fields)

    table = materialize(pages.select(F.xxhash64(url_col, html_col).alias("page"), url_col, html_col).mapInArrow(suffixes, "page long, key long, start int, loose boolean, content long"))
    several = table.groupBy("key").agg(F.min("content").alias("_a"), F.max("content").alias("_b"), F.max("loose").alias("_loose")).where("_loose and _a < _b").select("key")
    contents = table.join(broadcast_if_small(materialize(several)), "key").select("key", "content").distinct()
    shared = contents.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= run_pages).select("key")
    return table.where("loose").join(shared, "key").groupBy("page").agg(F.collect_set("start").alias("covered"))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", run_words: int = RUN_WORDS) -> DataFrame:
    """``id_col``, ``url_col``, text and n_chars of every row.

    A null or empty page has an empty text.  Pages with the same main text
    count as one page, so they don't make each other boilerplate.  Repeated
    rows and null ids come back as given, and other columns are not read."""
    covered = broadcast_if_small(materialize(repeated_runs(pages, url_col, html_col, run_words)))

    @F.arrow_udf("string")
    def extract(html: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.array((extract_text(h.as_py(), s.as_py(), run_words) for h, s in zip(html, starts)), pa.string())

    rows = pages.select(id_col, url_col, html_col).withColumn("page", F.xxhash64(url_col, html_col)).join(covered, "page", "left")
    texts = rows.select(id_col, url_col, extract(html_col, "covered").alias("text"))
    return texts.select(id_col, url_col, "text", F.char_length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_table(spark, data_dir, "pages"))
