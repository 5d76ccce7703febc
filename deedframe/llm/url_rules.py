"""Allow and block rules for web pages, carried over to other addresses of the same page.

A rule names a host, with all its subdomains, and the beginning of a path; the
longest rule that fits an address decides. Pages that no rule fits may still be
another address of a blocked page: they redirect to it, name it as their canonical
address, or are named by it. Such links make groups of equivalent addresses, found
as connected components, and a group that holds a blocked address is blocked.
Allowing comes first: an allowed address stays allowed, and a group that holds one
is not blocked.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedframe.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_ROUNDS = 100

# Comments and scripts are passed over, to their end or to the end of the page.
_TAGS = re.compile(r"<!--.*?(?:-->|\Z)|<script\b.*?(?:</script|\Z)|<(link|meta)\b([^>]*)", re.I | re.S)
_ATTRIBUTES = re.compile(r"""(?<![^\s"'/])([^\s"'/=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_REFRESH = re.compile(r"""[^;,]*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.I)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    parts = "^([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(rest, parts, 1), UPPER, LOWER), F.regexp_extract(rest, parts, 2)


def _address(url: Column) -> Column:
    """What names a page: host, path and query; the scheme and the place within the page don't matter."""
    host, path = host_and_path(url)
    return F.concat(host, path, F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1))


def links_of_page(url: str, page: str) -> list[str]:
    """The addresses that a page redirects to or names as canonical."""
    found = []
    for tag in _TAGS.finditer(page):
        if not tag[1]:
            continue
        values = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTES.findall(tag[2])}
        if tag[1].lower() == "link":
            target = values.get("href") if "canonical" in values.get("rel", "").lower().split() else None
        else:
            delayed = values.get("http-equiv", "").lower() == "refresh" and _REFRESH.match(values.get("content", ""))
            target = delayed[1] if delayed else None
        try:
            found += [urljoin(url, html.unescape(target).strip())] if target else []
        except ValueError:  # not an address, such as one with an open bracket in its host
            continue
    return found


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [
            (url, target)
            for url, page in zip(batch["url"].to_pylist(), batch["html"].to_pylist(), strict=True)
            for target in links_of_page(url, page)
        ]
        yield pa.RecordBatch.from_pydict({"url": [u for u, _ in pairs], "target": [t for _, t in pairs]}, pa.schema({"url": pa.string(), "target": pa.string()}))


def declared_links(pages: DataFrame) -> DataFrame:
    """``url, target`` for the redirects and canonical addresses in the html of ``pages``."""
    likely = pages.where("url is not null").where(F.col("html").rlike("(?i)canonical|refresh"))
    return likely.select("url", "html").mapInArrow(_links, "url string, target string")


def equivalent_addresses(links: DataFrame) -> DataFrame:
    """``address, first`` for every address in ``links`` (``a, b``), with the smallest address of its group.

    Links are rewritten until each group is a star around its smallest address. In
    turn, every address ties its larger neighbours, then itself and its smaller
    ones, to the smallest. The smallest neighbour is a grouped minimum, so a page
    that very many others point to is combined before it is shuffled.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    for _ in range(MAX_ROUNDS):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # An address without smaller neighbours keeps no link of its own but for those just made.
        links = large.where("a <> b").distinct().checkpoint()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        small = links.join(least, "a")
        links = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            centres = links.select("b").distinct()
            return links.toDF("address", "first").unionByName(centres.select(F.col("b").alias("address"), F.col("b").alias("first")))
        state = now
    raise RuntimeError(f"groups of addresses did not settle within {MAX_ROUNDS} rounds")


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each ``host, path`` in ``places``, as ``host, path, rule, allowed``.

    ``rules`` has ``host, path, verdict``. Places are matched by equality, on the
    ends of their host and on the beginnings of their path that have the length of
    one of the host's rules, so a host with very many rules costs no more than its
    distinct lengths. Of rules of equal length the longer host decides, then
    ``allow``. Places without a fitting rule are left out.
    """
    rules = rules.where("host is not null").select("host", F.coalesce("path", F.lit("")).alias("start"), (F.col("verdict") == "allow").alias("allowed"))
    labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    if not labels:
        return places.limit(0).select("host", "path", F.lit("").alias("rule"), F.lit(True).alias("allowed"))
    lengths = rules.groupBy(F.col("host").alias("site")).agg(F.collect_set(F.length("start")).alias("lengths"))
    ends = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in range(1, labels + 1))))
    cut = (
        places.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(ends).alias("site"))
        .join(lengths, "site")
        .select("host", "path", "site", F.explode("lengths").alias("n"))
        .where("n <= length(path)")
        .withColumn("start", F.substring("path", F.lit(1), F.col("n")))
    )
    found = cut.join(rules.withColumnRenamed("host", "site"), ["site", "start"])
    best = F.max(F.struct(F.length("site") + F.length("start"), F.length("site"), "allowed", F.concat("site", "start").alias("rule")))
    return found.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.allowed")


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``pages`` has ``page_id, url, html``; ``rules`` has ``host, path, verdict``
    (``allow`` or ``block``), where a null path fits every page of the host.
    ``links`` may add known redirects as ``url, target``. ``rule`` is the deciding
    rule, or null where the group of equivalent addresses decides; pages in no
    blocked group are allowed. Repeated pages are judged alike; a null address or
    one without ``://`` has an empty host and path and is allowed; null html has no
    links.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    edges = declared_links(pages)
    if links is not None:
        edges = edges.unionByName(links.select("url", "target").where("url is not null"))
    edges = edges.where(F.instr("target", "://") > 0).checkpoint()
    named = edges.select(F.explode(F.array("url", "target")).alias("url"))
    host, path = host_and_path(F.col("url"))
    named = named.select(_address(F.col("url")).alias("address"), host.alias("host"), path.alias("path")).distinct()
    groups = equivalent_addresses(edges.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b")))
    ruled = named.join(fitting_rules(named, rules), ["host", "path"])
    blocked = groups.join(ruled, "address").groupBy("first").agg(F.max("allowed").alias("allowed")).where("not allowed")
    aliases = groups.join(blocked, "first").select("address", F.lit(True).alias("alias"))
    places = pages.select("page_id", host.alias("host"), path.alias("path"), _address(F.col("url")).alias("address"))
    judged = places.join(fitting_rules(places, rules), ["host", "path"], "left").join(aliases, "address", "left")
    allowed = F.coalesce("allowed", ~F.col("alias"), F.lit(True))
    return judged.select("page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"))
