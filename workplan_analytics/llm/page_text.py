"""Main text of web pages, with wrappers inferred per host.

A page is read as a stream of structural tags and texts. The streams of a host
are aligned one after another into a wrapper, a regular expression without
unions: where two streams differ in a text, the wrapper gets a slot; where one
has further tags, it gets a repeated group if they repeat their neighbour and
an optional group otherwise. Text that stays constant while other text varies
belongs to the site, not to the page.

Page elements that say what they are (navigation, forms, adverts) are left out
first, and an article or main element is taken as the page's text; the wrapper
decides on text that no such element explains.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape
from typing import NamedTuple
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from workplan_analytics.llm.storage import keep, table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</(?:script|style|template|noscript|textarea|title|svg|iframe)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|(?P<text>[^<]+|<)", re.S | re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and names (in class, id or role) of what is not the page's own text.
NOISE_TAGS = frozenset("nav header footer aside form button select dialog menu".split())
NOISE_NAMES = frozenset("ad ads adbox advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments consent "
                        "cookie cookies disqus footer gdpr header masthead menu nav navbar navigation newsletter notice notices pagination "
                        "popup promo promoted related replies reply respond share sharing sidebar social sponsor sponsored subscribe "
                        "toolbar widget".split())
#: Words after such a name that leave its meaning, and before it that turn it.
NEUTRAL = frozenset("area bar block box buttons container item items links list posts section slot widgets wrap wrapper".split())
TURNING = frozenset("has hide hides no non with without".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
MAIN_TAGS = frozenset(("article", "main"))
#: Longest group of tags looked at for repetition; page streams of a host are
#: merged in this many parts first, so that a large site uses many tasks.
LONGEST_GROUP, PARTS = 8, 32


class Block(NamedTuple):
    text: str
    main: bool
    token: str


def _names_noise(name: str) -> bool:
    """Whether a class, id or role is or ends in one of ``NOISE_NAMES``."""
    parts = [p for p in re.split(r"[^a-z]+", name) if p]
    while len(parts) > 1 and parts[-1] in NEUTRAL:
        parts.pop()
    return bool(parts) and parts[-1] in NOISE_NAMES and TURNING.isdisjoint(parts)


def _is_noise(tag: str, attrs: str) -> bool:
    if tag in NOISE_TAGS:
        return True
    return bool(attrs) and tag not in ("body", "html") and any(
        _names_noise(name) for names in NAMED.findall(attrs) for name in names.lower().split())


def _around_main(tokens: list[re.Match[str]]) -> set[int]:
    """Places of the start tags that are or contain an article or main element,
    but for those within an article, such as comments on it."""
    found: set[int] = set()
    path: list[tuple[int, str]] = []
    inside: Counter[str] = Counter()
    for i, m in enumerate(tokens):
        tag = (m["tag"] or "").lower()
        if not tag or tag in VOID:
            continue
        if not m["end"]:
            path.append((i, tag))
            if tag in MAIN_TAGS and not inside["article"]:
                for at, _ in reversed(path):
                    if at in found:
                        break
                    found.add(at)
            inside[tag] += 1
        elif inside[tag]:
            closed = ""
            while closed != tag:
                closed = path.pop()[1]
                inside[closed] -= 1
    return found


def read_page(html: str | None) -> tuple[list[Block], list[str]]:
    """The text blocks outside noise, and the page's stream: structural tags
    and, as ``#`` with a checksum, the texts outside articles."""
    blocks: list[Block] = []
    stream: list[str] = []
    text: list[str] = []
    noise: list[str] = []
    main = 0

    def close_block() -> None:
        words = " ".join("".join(text).split())
        text.clear()
        if words and not noise:
            token = f"#{crc32(words.encode('utf-8', 'replace')):x}"
            blocks.append(Block(words, main > 0, token))
            if not main:
                stream.append(token)

    tokens = list(TOKEN.finditer(html or ""))
    around_main = _around_main(tokens)
    for i, m in enumerate(tokens):
        if m["text"]:
            if not noise:
                text.append(unescape(m["text"]))
        elif m["tag"]:
            tag, ends = m["tag"].lower(), bool(m["end"])
            inline = tag in INLINE
            if tag == "br":
                text.append(" ")
            if noise:
                # Only the elements of the outermost noise are followed.
                if tag == noise[0] and tag not in VOID:
                    noise.pop() if ends else noise.append(tag)
                continue
            if not inline:
                close_block()
            if not ends and tag not in VOID and i not in around_main and _is_noise(tag, m["attrs"]):
                noise.append(tag)
            elif tag in MAIN_TAGS:
                main = max(0, main + (-1 if ends else 1))
            if not inline and not main:
                stream.append(m["end"] + tag)
    close_block()
    return blocks, collapse(stream)


def collapse(stream: list[str]) -> list[str]:
    """The stream with runs of equal groups of tags written once, marked ``+``.
    Their texts become one checksum: only other pages can show that they vary."""
    out: list[str] = []
    for token in stream:
        out.append(token)
        for size in range(1, min(LONGEST_GROUP, len(out) // 2) + 1):
            last, before = out[-size:], out[-2 * size:-size]
            if [_shape(t) for t in last] == [_shape(t) for t in before] and not all(t[0] == "#" for t in last):
                out[-2 * size:] = [_merged(a, b, "+", f"#{crc32((a + b).encode()):x}") for a, b in zip(before, last)]
                break
    return out


def _shape(token: str) -> str:
    return "#" if token[0] == "#" else token.rstrip("+?")


def _merged(a: str, b: str, mark: str = "", slot: str = "#") -> str:
    """Two aligned tokens: different texts become a slot, marks add up."""
    marks = "".join(c for c in "+?" if c in a[-2:] + b[-2:] + mark)
    same = a.rstrip("+?") == b.rstrip("+?")
    return (a.rstrip("+?") if same else slot) + marks


def align(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper widened so that it also covers ``stream``."""
    out: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, [_shape(t) for t in wrapper], [_shape(t) for t in stream], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_merged(x, y) for x, y in zip(wrapper[a:b], stream[c:d])]
            continue
        for group in (wrapper[a:b], stream[c:d]):
            before = out[-len(group):]
            if group and [_shape(t) for t in before] == [_shape(t) for t in group]:
                out[-len(group):] = [_merged(x, y, "+") for x, y in zip(before, group)]
            else:
                out += [_merged(t, t, "?") for t in group]
    return out


def infer_wrappers(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``host, wrapper`` (a JSON list of tokens) from ``host, html``."""
    def streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter((host, json.dumps(read_page(html)[1])) for host, html in zip(batch["host"], batch["html"]))
            yield pd.DataFrame([(h, s) for h, s in seen], columns=["host", "stream"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[str] | None = None
        for stream in sorted(group["stream"], key=lambda s: (len(s), s)):
            tokens = json.loads(stream)
            wrapper = tokens if wrapper is None else align(wrapper, tokens)
        return pd.DataFrame({"host": [group["host"].iloc[0]], "stream": [json.dumps(wrapper)]})

    distinct = pages.select("host", "html").mapInPandas(streams, "host string, stream string").distinct()
    part = F.pmod(F.xxhash64("stream"), F.lit(PARTS)).alias("part")
    parts = distinct.groupBy("host", part).applyInPandas(merge, "host string, stream string")
    merged = parts.groupBy("host").applyInPandas(merge, "host string, stream string")
    return keep(spark, merged.select("host", F.col("stream").alias("wrapper")), "wrappers")


def main_text(html: str | None, constant: frozenset[str]) -> str:
    """The page's blocks, joined by blank lines: those of its article, if it
    has one, else those that the host's wrapper does not hold as constant."""
    blocks, _ = read_page(html)
    own = [b for b in blocks if b.main] or [b for b in blocks if b.token not in constant]
    return "\n\n".join(b.text for b in own)


def constant_texts(wrapper: str | None) -> frozenset[str]:
    """Texts that all streams of a host share; none unless other text varies."""
    tokens = json.loads(wrapper or "[]")
    fixed = frozenset(t for t in tokens if t[0] == "#" and t[1:].isalnum())
    return fixed if any(t.rstrip("+?") == "#" for t in tokens) else frozenset()


def extract_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` instead of ``html``; ``url`` names the host.

    Pages without a URL form a host of their own. Null and empty pages have an
    empty text. Rows that repeat are each extracted; a column named ``text`` is
    replaced, all others pass through.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.drop("text").withColumn("host", host)
    wrappers = infer_wrappers(spark, hosted)
    joined = hosted.join(wrappers, "host", "left").drop("host")
    others = joined.drop("html", "wrapper").schema
    names = list(others.names)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, frozenset[str]] = {}
        for batch in batches:
            texts = []
            for html, wrapper in zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist()):
                if wrapper not in known:
                    known.clear()
                    known[wrapper] = constant_texts(wrapper)
                texts.append(main_text(html, known[wrapper]))
            yield batch.select(names).append_column("text", pa.array(texts, pa.string()))

    return joined.mapInArrow(extract, StructType([*others, StructField("text", StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(spark, table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
