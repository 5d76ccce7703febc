"""Main text of web pages by wrapper induction.

Pages of one host come from the same template. The structure of each page is
aligned with that of the host's first page by simple tree matching, so that
elements in the same place of the template are known as such. Text that stands
in the same place on nearly all different articles of the host is part of the
template; places whose text varies are slots, and slots hold the content. Slots
that are not the article (menus, adverts, comments and the like) are told by
their elements' names and classes. Where a page marks its article, only text in
it counts. There, recurring text that more of the article follows may be its heading
or label and stays; what recurs after the end of the article's own text is template.

Runs of equal elements count as one, so a template is small however long its
articles are, and alignments are cached. Only places and text hashes are
shuffled; a host with very many pages is counted where its pages were read, and the
hosts' templates are sent to the pages unless they are too large for that.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Text on at least this share of a host's different articles, in one place, is template.
TEMPLATE_SHARE = 0.8
TEMPLATE_PAGES = 3
#: Elements nested deeper than this count as part of the element at this depth when pages are aligned.
DEPTH = 100
#: Rows and characters of a table of hosts up to which it is broadcast; beyond them it is joined by shuffle.
BROADCAST_ROWS, BROADCAST_CHARS = 1_000_000, 64 << 20

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split()
)
# An opening tag on the left ends the open elements on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NOT_IN_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
BOILERPLATE_TAGS = RAW | frozenset("head nav footer aside form button select dialog svg canvas object audio video".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies search share sharing sidebar social sponsored subscribe toolbar widget".split()
)

# Names of parts that belong to an article when they stand inside it.
ARTICLE_NAMES = frozenset(["header"])

#: Added to the places of text in a marked article.
IN_ARTICLE = 1 << 32

Tree = tuple  # (tag, (child, ...))


class Element:
    __slots__ = ("tag", "parent", "children", "dropped", "main", "place")

    def __init__(self, tag: str, parent: Element | None, names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.children, self.place = tag, parent, [], -1
        inside = parent is not None
        self.main = inside and parent.main or tag in ("article", "main")
        own = tag in BOILERPLATE_TAGS or tag == "header" and not (inside and parent.main)
        if names and not own and tag not in ("html", "body", "main"):
            own = bool(names - ARTICLE_NAMES if inside and parent.main else names)
        self.dropped = own or inside and parent.dropped


def parse(page: str) -> tuple[Element, list[tuple[Element, str]]]:
    """The tree of a page's block elements, and its text blocks in page order."""
    root = Element("", None)
    stack, at, parts = [root], 0, []
    blocks: list[tuple[Element, str]] = []
    opened: Counter[str] = Counter()

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append((stack[-1], text))
        parts.clear()

    def close(tags: frozenset[str] | set[str], until: tuple[str, ...] = ()) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                if stack[depth].tag not in INLINE:
                    flush()
                opened.subtract(e.tag for e in stack[depth:])
                del stack[depth:]
                return
            if stack[depth].tag in until:
                return

    while m := TAG.search(page, at):
        if m.start() > at and not stack[-1].dropped:
            parts.append(page[at : m.start()])
        at = m.end()
        closing, tag, rest = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        elif tag in INLINE and not opened[tag] and not Element(tag, None, _names(rest)).dropped:
            continue  # only an inline element to drop, and what it holds, is kept track of
        elif closing:
            close({tag})
        elif tag in RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
            stack[-1].children.append(Element(tag, stack[-1]))
            if end:
                at = page.find(">", at) + 1 or len(page)
        else:
            if tag in NOT_IN_PARAGRAPH:
                close({"p"}, ("table", "button"))
            if tag in ENDS:
                close(ENDS[tag], ("ul", "ol", "dl", "table"))
            if tag not in INLINE:
                flush()
            element = Element(tag, stack[-1], _names(rest))
            stack[-1].children.append(element)
            if tag not in VOID:
                stack.append(element)
                opened[tag] += 1
    if not stack[-1].dropped:
        parts.append(page[at:])
    flush()
    return root, blocks


def _names(attributes: str) -> frozenset[str]:
    """The words in an element's class, role and id that tell boilerplate.

    An id often names a topic, as in ``social-policy``, so it counts only if all of its words do.
    """
    if not attributes:
        return frozenset()
    found = set()
    for kind, *values in NAMES.findall(attributes):
        words = set(re.findall("[a-z]+", "".join(values).lower()))
        if kind.lower() != "id" or words <= BOILERPLATE_NAMES:
            found |= words & BOILERPLATE_NAMES
    return frozenset(found)


def fold(root: Element) -> Tree:
    """The page's structure with runs of equal siblings as one; numbers every element's place."""
    count = 0

    def merged(elements: list[Element], depth: int = 0) -> Tree:
        nonlocal count
        for element in elements:
            element.place = count
        if depth == DEPTH:
            below = list(elements)
            while below:
                element = below.pop()
                element.place = count
                below += element.children
            count += 1
            return elements[0].tag, ()
        count += 1
        runs: list[list[Element]] = []
        for child in (c for element in elements for c in element.children):
            if runs and runs[-1][0].tag == child.tag:
                runs[-1].append(child)
            else:
                runs.append([child])
        return elements[0].tag, tuple(merged(run, depth + 1) for run in runs)

    return merged([root])


def _size(tree: Tree) -> int:
    return 1 + sum(map(_size, tree[1]))


@lru_cache(maxsize=20_000)
def align(tree: Tree, template: Tree) -> dict[int, int]:
    """Place in ``template`` of each place in ``tree`` that simple tree matching pairs."""

    @lru_cache(maxsize=None)
    def match(a: Tree, b: Tree) -> tuple[int, tuple[tuple[int, int], ...]]:
        """Number of paired nodes, and which children are paired."""
        if a[0] != b[0]:
            return 0, ()
        best = [[0] * (len(b[1]) + 1) for _ in range(len(a[1]) + 1)]
        for i, x in enumerate(a[1]):
            for j, y in enumerate(b[1]):
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + match(x, y)[0])
        pairs, i, j = [], len(a[1]), len(b[1])
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((i, j))
        return best[-1][-1] + 1, tuple(pairs)

    places: dict[int, int] = {}

    def walk(a: Tree, b: Tree, at: int, to: int) -> None:
        places[at] = to
        starts = [[first + 1] for first in (at, to)]
        for tree, own in zip((a, b), starts, strict=True):
            for child in tree[1]:
                own.append(own[-1] + _size(child))
        for i, j in match(a, b)[1]:
            walk(a[1][i], b[1][j], starts[0][i], starts[1][j])

    walk(tree, template, 0, 0)
    return places


def content_blocks(page: str, template: str | None) -> list[tuple[int, str]]:
    """The article's blocks: place in the host's template (-1: none) and text.

    If the page marks an article or main part, only that counts, and its places
    are those from ``IN_ARTICLE`` on.
    """
    root, blocks = parse(page)
    kept = [(e, text) for e, text in blocks if not e.dropped]
    places, first = align(fold(root), _read_tree(template)) if template else {}, 0
    if any(e.main for e, _ in kept):
        kept, first = [(e, text) for e, text in kept if e.main], IN_ARTICLE
    return [(first + places[e.place] if e.place in places else -1, text) for e, text in kept]


def without_template(blocks: list[tuple[int, str]], fixed: frozenset[tuple[int, int]]) -> list[str]:
    """The texts of ``blocks`` but for those in ``fixed``; in a marked article only what follows its own text is left out."""
    own = [(place, _hash(text)) not in fixed for place, text in blocks] if fixed else [True] * len(blocks)
    end = len(own) - own[::-1].index(True) if True in own else len(own)
    return [text for i, (place, text) in enumerate(blocks) if own[i] or place >= IN_ARTICLE and i < end]


def _write_tree(tree: Tree) -> str:
    return f"{tree[0]}({' '.join(map(_write_tree, tree[1]))})"


@lru_cache(maxsize=10_000)
def _read_tree(text: str) -> Tree:
    stack: list[list] = [[]]
    for tag, end in re.findall(r"([^\s()]*)\(|(\))", text):
        if end:
            name, *children = stack.pop()
            stack[-1].append((name, tuple(children)))
        else:
            stack.append([tag])
    return stack[0][0]


def _map(df: DataFrame, schema: str, rows_of) -> DataFrame:
    """``rows_of`` applied to each row's values; it returns rows of ``schema``."""
    fields = [f.split() for f in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string()}

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [row for values in zip(*batch.columns, strict=True) for row in rows_of(*(v.as_py() for v in values))]
            columns = list(zip(*made, strict=True)) or [[]] * len(fields)
            arrays = [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])

    return df.mapInArrow(apply, schema)


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


def host_of(url: Column) -> Column:
    """The address's host in lower case, empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/?#]*//(?:[^/?#@]*@)?([^/:?#]*)", 1))


def _sent_to_pages(hosts: DataFrame, *texts: str) -> DataFrame:
    """``hosts``, marked for broadcast if it is measured to be small."""
    chars = sum((F.coalesce(F.length(t), F.lit(0)) for t in texts), F.lit(0))
    n, size = hosts.agg(F.count(F.lit(1)), F.coalesce(F.sum(chars), F.lit(0))).first()
    return F.broadcast(hosts) if n <= BROADCAST_ROWS and size <= BROADCAST_CHARS else hosts


def _common_texts(pages: DataFrame) -> DataFrame:
    """``host, fixed``: place and hash of texts on nearly all different contents of a host.

    ``pages`` has ``host, template, fixed, page``. If ``fixed`` is given, only its
    texts are looked for, and only on pages that consist mostly of other text.
    """

    def texts_of(host, template, fixed, page):
        blocks, among = content_blocks(page, template), _fixed(fixed)
        content = _hash("\n\n".join(text for _, text in blocks))
        found = [(place, _hash(text), len(text)) for place, text in blocks]
        if all(place < 0 for place, *_ in found):
            return set()
        if among:
            common = [block for block in found if block[:2] in among]
            if 2 * sum(n for *_, n in common) > sum(n for *_, n in found):
                return set()
            found = common
        return {(host, -1, 0, content)} | {(host, place, text, content) for place, text, _ in found if place >= 0}

    seen = _map(pages.select("host", "template", "fixed", "page"), "host string, place long, text long, content long", texts_of)
    counts = seen.distinct().groupBy("host", "place", "text").agg(F.count("*").alias("n")).checkpoint()
    totals = counts.where("place = -1").select("host", F.col("n").alias("total"))
    return (
        counts.where((F.col("place") >= 0) & (F.col("n") >= TEMPLATE_PAGES))
        .join(totals, "host")
        .where(F.col("n") >= TEMPLATE_SHARE * F.col("total"))
        .groupBy("host")
        .agg(F.array_join(F.collect_list(F.concat_ws(":", "place", "text")), " ").alias("fixed"))
    )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``host, template, fixed``: each host's structure, and the texts that belong to it.

    ``pages`` has ``page_id, host, page``. ``fixed`` lists place and text hash.
    Pages with equal contents count once. Near copies of one article have most of
    their text in common, so only pages that also hold as much text of their own
    decide what is template.
    """
    first = pages.where("page != ''").groupBy("host").agg(F.min("page_id").alias("page_id")).checkpoint()
    templates = _map(
        pages.join(_sent_to_pages(first.select("page_id")), "page_id").select("host", "page"),
        "host string, template string",
        lambda host, page: [(host, _write_tree(fold(parse(page)[0])))],
    )
    templates = templates.groupBy("host").agg(F.min("template").alias("template")).checkpoint()
    fixed = _common_texts(pages.join(_sent_to_pages(templates, "template"), "host").withColumn("fixed", F.lit(None).cast("string"))).checkpoint()
    if not fixed.isEmpty():
        likely = templates.join(fixed, "host").checkpoint()
        fixed = _common_texts(pages.join(_sent_to_pages(likely, "template", "fixed"), "host"))
    return templates.join(fixed, "host", "left").checkpoint()


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per page: ``page_id, url, text``, the article's blocks joined by blank lines.

    A page without content, or null, gives an empty text; pages without a valid
    address form one group. Repeated rows are extracted as often as they occur.
    Ids must not be null; other columns are ignored; an empty table gives no rows.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"),
        F.coalesce(F.col(html_col), F.lit("")).alias("page"),
    )
    wrappers = induce_wrappers(rows)

    def text_of(page_id, url, template, fixed, page):
        return [(page_id, url, "\n\n".join(without_template(content_blocks(page, template), _fixed(fixed))))]

    joined = rows.join(_sent_to_pages(wrappers, "template", "fixed"), "host", "left").select("page_id", "url", "template", "fixed", "page")
    return _map(joined, "page_id long, url string, text string", text_of)


@lru_cache(maxsize=1_000)
def _fixed(listed: str | None) -> frozenset[tuple[int, int]]:
    return frozenset(tuple(map(int, pair.split(":"))) for pair in (listed or "").split())
