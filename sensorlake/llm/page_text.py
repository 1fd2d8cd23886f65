"""Main text of web pages: the contiguous region in which words outweigh tags by the most.

Every word scores one point and every tag costs some; the region with the
highest sum is found in one scan.  What a tag costs is learnt from pages that
mark their article themselves: tags that occur within articles are cheap, tags
that surround them are dear.  Elements that never belong to an article, such as
menus and adverts, take no part in the scan.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled pages that the tag costs are learnt from, and the longest page taken into that sample.
SAMPLE_PAGES = 2000
SAMPLE_CHARS = 200_000
CHEAPEST, DEAREST, UNKNOWN = 0.1, 5.0, 1.0

# Comments, then elements whose content isn't markup, then tags (a tag's quoted attributes may hold ">").
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|template|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^"'>]++|"[^"]*+"|'[^']*+')*+|[^>]*+)>"""
    r"|<[!?/][^>]*+>",
    re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 "
    "h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
APART = frozenset("aside button dialog footer form head menu nav select".split())
# Words in an element's class, id or role that set it apart from the article.
APART_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices "
    "popup promo promoted related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())


def set_apart(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element never belongs to an article's text; a header does only within the article itself."""
    if name in APART or name == "header" and not in_article:
        return True
    if name in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    named = " ".join(a or b or c for _, a, b, c in ATTRIBUTE.findall(attributes)).lower()
    return not APART_WORDS.isdisjoint(re.split(r"[^a-z]+", named))


def tokens(page: str) -> Iterator[tuple[str, str, bool]]:
    """``(tag, text, in_article)`` in page order, one of the first two empty, without elements set apart.

    ``tag`` is the element's name, with a slash before it at its end.
    """
    stack: list[tuple[str, bool]] = []
    apart = articles = at = 0
    for found in MARKUP.finditer(page):
        if not apart and found.start() > at:
            yield "", page[at:found.start()], articles > 0
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if found["end"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                apart -= sum(s for _, s in stack[depth:])
                articles -= sum(n == "article" for n, _ in stack[depth:])
                del stack[depth:]
        else:
            if name in BLOCKS and stack and stack[-1][0] == "p":
                apart -= stack.pop()[1]
            if name not in VOID and not found["attributes"].endswith("/"):
                stack.append((name, set_apart(name, found["attributes"], articles > 0)))
                apart += stack[-1][1]
                articles += name == "article"
        if not apart:
            yield found["end"] + name, "", articles > 0
    if not apart and at < len(page):
        yield "", page[at:], articles > 0


def tag_costs(pages: list[str]) -> dict[str, float]:
    """What each tag costs, by how much more often it stands outside articles than within, per word of either."""
    within, outside, words = Counter(), Counter(), [1, 1]
    for page in pages:
        for tag, text, in_article in tokens(page):
            if tag:
                (within if in_article and tag != "article" else outside)[tag] += 1
            else:
                words[in_article] += len(text.split())
    return {t: min(DEAREST, max(CHEAPEST, UNKNOWN + math.log((outside[t] + 1) / (within[t] + 1))))
            for t in within | outside}


def best_region(scores: np.ndarray) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum, the longest of equal ones; empty if none is positive."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    lowest = np.minimum.accumulate(sums)
    gains = sums - lowest
    if gains.max(initial=0.0) <= 0:
        return 0, 0
    end = len(gains) - 1 - int(np.argmax(gains[::-1]))
    return int(np.argmax(sums[:end + 1] == lowest[end])), end


def main_text(page: str | None, costs: Mapping[str, float]) -> str:
    """The text of a page's best region: blocks in page order, an empty line between them; empty if there is none.

    Character references are decoded and white space within a block becomes one space.
    """
    items = list(tokens(page or ""))
    scores = np.array([-costs.get(tag, UNKNOWN) if tag else len(text.split()) for tag, text, _ in items], float)
    start, end = best_region(scores)
    blocks, block = [], []
    for tag, text, _ in items[start:end]:
        if tag.lstrip("/") in BLOCKS:
            blocks.append("".join(block))
            block = []
        elif tag in ("br", "td", "th"):
            block.append(" ")
        else:
            block.append(text)
    blocks.append("".join(block))
    return "\n\n".join(b for b in (" ".join(entities.unescape(b).split()) for b in blocks) if b)


def learn_costs(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Tag costs from at most ``sample_pages`` pages that mark an article, the first by a hash of their address."""
    marked = pages.filter(F.col("html").rlike("(?i)<article[\\s>]") & (F.length("html") <= SAMPLE_CHARS))
    hashed = marked.select("html", F.xxhash64("url", "html").alias("h"))
    # Only hashes are ranked; then the chosen pages alone reach the driver, copies once.
    first = [r["h"] for r in hashed.select("h").distinct().orderBy("h").limit(sample_pages).collect()]
    chosen = hashed.filter(F.col("h") <= max(first)) if first else hashed.limit(0)
    return tag_costs([r["html"] for r in chosen.groupBy("h").agg(F.first("html").alias("html")).collect()])


def extract(html: Column | str, costs: Mapping[str, float]) -> Column:
    """The main text of each whole page; null counts as empty."""
    costs = dict(costs)

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, costs) for page in batch], dtype=object)

    return F.pandas_udf(each, "string")(F.col(html) if isinstance(html, str) else html)


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    texts = pages.select("page_id", "url", extract("html", learn_costs(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
