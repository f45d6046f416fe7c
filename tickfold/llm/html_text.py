"""Extract the main text of web pages by comparing neighbouring pages."""

from __future__ import annotations

import bisect
import html
import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.url_filter import host_and_path

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*+>",
    re.I | re.S,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s\"'>]++)", re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
# Blocks whose end tag may be missing: the next block ends them.
LOOSE = set("p li dt dd tr td th option thead tbody tfoot colgroup".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
SIDE = set("head nav aside footer button select dialog menu".split())
SIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " footer masthead menu nav navbar navigation newsletter notice notices popup promo related share sharing sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)


def blocks(page: str) -> list[tuple[str, str]]:
    """The text blocks of a page, each with the part it lies in: ``main``
    (the article), ``side`` (menus, notices and the like) or ``body``.

    Forms and elements named like side parts may also wrap the whole page. So
    an article in a form is one still; an article in a named element is one if
    the page has no other; and if nothing but such wrappers has text, that is
    the body.
    """
    out, text, at = [], [], 0
    stack: list[tuple[str, str]] = [("", "body")]
    loose = ""  # part of an unclosed paragraph, if it has one of its own

    def close() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            out.append((line, loose or stack[-1][1]))
        text.clear()

    for tag in TAG.finditer(page):
        text.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            text.append(" " if name == "br" else "")
            continue
        close()
        loose = ""
        if tag[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        part = stack[-1][1]
        names = {n for value in NAMED.findall(tag[4]) for n in re.split(r"[^a-z]+", value.lower())} if "=" in tag[4] and name not in ("html", "body") else set()
        marked = name in ("article", "main")
        if part == "side" or name in SIDE or name == "header" and part in ("body", "form", "named"):
            part = "side"
        elif not marked and (name == "form" or names & SIDE_NAMES):
            within = any(n == "article" for n, _ in stack)
            part = "side" if within else "form" if name == "form" and part not in ("named", "wrapped") and not names & SIDE_NAMES else "named"
        elif marked or "main" in names:
            part = "wrapped" if part in ("named", "wrapped") else "article" if "article" in (name, part) else "main"
        if name in LOOSE:
            loose = part
        elif name not in EMPTY:
            stack.append((name, part))
    text.append(page[at:])
    close()
    found = {part for _, part in out}
    wrapper = "body" if found <= {"form", "named", "side"} else "side"
    parts = {"article": "main", "wrapped": "side" if "article" in found else "main", "form": wrapper, "named": wrapper}
    return [(line, parts.get(part, part)) for line, part in out]


def _ends(a: list, b: list) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each start of
    ``b``, with one bit for each item of ``b``."""
    places: dict = {}
    for i, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(b)) - 1
    row = full
    for x in a:
        met = row & places.get(x, 0)
        row = (row + met | row - met) & full
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(1 - bits[: len(b)].astype(np.int64))])


def common(a: list, b: list, first: int = 0) -> list[int]:
    """Which items of ``a`` (numbered from ``first``) are in a longest common
    subsequence with ``b``; memory stays in proportion to the inputs."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    found = list(range(first, first + start))
    a, b, first = a[start:], b[start:], first + start
    if not a or not b:
        return found
    if len(a) == 1:
        return found + [first] * (a[0] in b)
    half = len(a) // 2
    split = int(np.argmax(_ends(a[:half], b) + _ends(a[half:][::-1], b[::-1])[::-1]))
    return found + common(a[:half], b[:split], first) + common(a[half:], b[split:], first + half)


def shared_lines(own: list[tuple[str, str]], other: list[tuple[str, str]]) -> set[int]:
    """Numbers of the lines of one page that align with lines of another."""
    both = {t for t, _ in own} & {t for t, _ in other}
    numbers = [i for i, (t, _) in enumerate(own) if t in both]
    return {numbers[i] for i in common([own[i][0] for i in numbers], [t for t, _ in other if t in both])}


def main_text(own: list[tuple[str, str]], other: list[tuple[str, str]]) -> str:
    """The lines of a page that its neighbour lacks, put right by what the
    markup says: lines of an article stay though a copy of it has them too,
    and side parts go though their text differs from page to page."""
    shared = shared_lines(own, other)
    marked = any(part == "main" for _, part in own)
    return "\n".join(t for i, (t, part) in enumerate(own) if part == "main" or not marked and part == "body" and i not in shared)


def _likeness(a: str, b: str) -> int:
    """Length of the common start of two paths."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


PLACE = ["host", "path", "number", "digest"]


def _blocks_with_edges(keyed: DataFrame, blocks_wanted: int) -> DataFrame:
    """``keyed`` cut into blocks of consecutive pages, in the order of ``PLACE``.
    A block that starts or ends within a host also gets, as ``guest``, the
    nearest page beyond that edge whose text differs from the page at the edge,
    however many copies or whole blocks lie between."""
    spark = keyed.sparkSession
    if blocks_wanted < 2:
        return keyed.withColumns({"block": F.lit(0), "guest": F.lit(False)})
    per_block = 20
    sample = keyed.select(*PLACE).orderBy(F.xxhash64(*PLACE), *PLACE).limit(per_block * blocks_wanted).collect()
    edges = sorted(map(tuple, sample))[per_block::per_block]
    shared = spark.sparkContext.broadcast(edges)

    def block_of(*place: pd.Series) -> pd.Series:
        return pd.Series([bisect.bisect_right(shared.value, row) for row in zip(*place)], dtype=np.int32)

    block_of.__annotations__ = {"place": pd.Series, "return": pd.Series}
    dealt = keyed.withColumn("block", F.pandas_udf(block_of, "int")(*PLACE))

    def same_text(htmls: pd.Series) -> pd.Series:
        texts = ("\n".join(t for t, _ in blocks(page or "")) for page in htmls)
        return pd.Series([xxhash.xxh3_64_intdigest(t.encode("utf-8", "surrogatepass")) >> 1 for t in texts], dtype=np.int64)

    same_text.__annotations__ = {"htmls": pd.Series, "return": pd.Series}
    # Only hosts that an edge falls into have pages in several blocks.
    cut_hosts = dealt.where(F.col("host").isin(sorted({edge[0] for edge in edges})))
    known = cut_hosts.select(*PLACE, "block", F.pandas_udf(same_text, "long")("html").alias("text"))

    def ends(pages: pd.DataFrame) -> pd.DataFrame:
        """The first and last page of a block, and the nearest to each that differs."""
        pages = pages.sort_values(PLACE[1:], ignore_index=True)
        wanted = {0, len(pages) - 1}
        for edge, side in ((0, 0), (-1, -1)):
            others = np.flatnonzero(pages["text"] != pages["text"].iloc[edge])
            wanted |= {int(others[side])} if len(others) else set()
        return pages.iloc[sorted(wanted)]

    def guests(pages: pd.DataFrame) -> pd.DataFrame:
        """For each block of a host the differing pages before and after it."""
        pages = pages.sort_values(["block", *PLACE[1:]], ignore_index=True)
        out = []
        for block, own in pages.groupby("block"):
            before, after = pages[pages["block"] < block], pages[pages["block"] > block]
            out.append(before[before["text"] != own["text"].iloc[0]].tail(1).assign(block=block))
            out.append(after[after["text"] != own["text"].iloc[-1]].head(1).assign(block=block))
        return pd.concat(out)

    summary = known.groupBy("host", "block").applyInPandas(ends, known.schema)
    asked = summary.groupBy("host").applyInPandas(guests, known.schema).select(*PLACE, "block")
    # At most two keys for each block that an edge cuts from its host.
    visiting = keyed.join(F.broadcast(asked), PLACE).select(*keyed.columns, "block", F.lit(True).alias("guest"))
    return dealt.withColumn("guest", F.lit(False)).unionByName(visiting)


def extract_text(pages: DataFrame, pages_per_block: int = 2000) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``
    (``page_id``, ``url``, ``html``; other columns are ignored).

    Pages are sorted by host and path, and each is compared with the nearest
    one before or after it on the same host that has other text: the one whose
    path has more in common with its own. Lines that both have, in the same
    order, are the site's frame and go. Where all pages of a host are copies of
    one, they keep all lines of their body.

    A null or empty page gives the empty text. Pages without a URL count as
    one host. Repeated rows are pages like any other. Character references are
    decoded; the white space of a block becomes single spaces; blocks are
    lines.

    Sorted pages are dealt out in blocks of about ``pages_per_block``, so a
    large host goes to many tasks. Pages from beyond its edges visit a block,
    so the blocks do not change what is found. A task holds the text of three
    pages at a time besides its batch, and of copies in a row only their ids
    and URLs.
    """
    host, path = host_and_path(F.col("url"))
    keyed = pages.select(
        "page_id", "url", "html", host.alias("host"), path.alias("path"),
        F.coalesce(F.col("page_id").cast("long"), F.lit(-(2**63))).alias("number"), F.xxhash64("html").alias("digest"),
    )
    wanted = math.ceil(keyed.count() / pages_per_block) or 1
    dealt = _blocks_with_edges(keyed, wanted).select("page_id", "url", "html", "host", "path", "block", "guest", "number", "digest")
    dealt = dealt.repartition(wanted, "block").sortWithinPartitions("block", *PLACE).drop("number", "digest")

    def runs(parts: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, list]]:
        """Pages in a row with the same host and text: block and host, and for
        each page its id, URL, path, blocks (one list for all that have the
        same) and whether it is a guest."""
        host, run = None, []
        for part in parts:
            for page, url, page_html, page_host, path, block, guest in part.itertuples(index=False, name=None):
                page_host = block, page_host
                own = blocks(page_html or "")
                if run and own == run[-1][3]:
                    own = run[-1][3]
                if run and (page_host != host or own is not run[-1][3] and [t for t, _ in own] != [t for t, _ in run[-1][3]]):
                    yield host, run
                    run = []
                host = page_host
                run.append((page, url, path, own, guest))
        if run:
            yield host, run

    def extract(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        before, run = None, None
        for after in itertools.chain(runs(parts), [None]):
            if run:
                near = [x[1][at] for x, at in ((before, -1), (after, 0)) if x and x[0] == run[0]]
                texts: dict = {}
                for page, url, path, own, guest in run[1]:
                    if guest:
                        continue
                    other = max(near, key=lambda x: _likeness(x[2], path))[3] if near else []
                    key = id(own), id(other) if near else None
                    if key not in texts:
                        texts[key] = main_text(own, other)
                    out.append((page, url, texts[key]))
                    if len(out) == 1000:
                        yield pd.DataFrame(out, columns=["page_id", "url", "text"])
                        out = []
            before, run = run, after
        yield pd.DataFrame(out, columns=["page_id", "url", "text"])

    return dealt.mapInPandas(extract, "page_id long, url string, text string")


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    texts = extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
