"""Main text of web pages, found with a style tree of each site.

The pages of a host are merged into one tree of elements.  An element's
presentation (the tags inside it) and its content (the texts inside it) each have
an entropy over the pages: what looks and reads the same everywhere is part of the
site, not of a page.  The tree is built from whole pages.  Branches of low importance
are removed from every page, as are those whose own tag or class says what they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.common import read_table, text_slices, written

#: Elements that hold no article text.
OTHER_TAGS = frozenset(
    "nav header footer aside form menu dialog button select noscript template iframe object svg canvas head".split()
)
RAW_TAGS = frozenset("script style textarea title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Words in a class, id or role that mark an element as no article text.
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice notices comment comments respond replies disqus sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "footer header share sharing social related newsletter subscribe popup modal complementary contentinfo search".split()
)
#: An opened element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("html body article main section div table ul ol dl td th blockquote aside nav form".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.S
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

WHOLE = re.compile(r"/(?:html|body)(?:\.[^/]*)?$")

# A branch goes if the tree gives it less importance than this ...
LEAST_IMPORTANCE = 0.2
# ... and so many pages of the host hold it.  With fewer, chance decides.
LEAST_PAGES = 8
DAMPING = 0.9


def _is_other(tag: str, attributes: str) -> bool:
    """Whether an element is left out with all that is in it."""
    return tag in OTHER_TAGS or bool(
        attributes and tag not in ("html", "body", "main") and re.search(r"(?:^|\s)hidden(?=[\s/=]|$)", attributes)
    )


def _is_named_other(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's names mark it as no article text.

    A name such as ``no-sidebar`` tells what is absent, and a header in an article is its own.
    """
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    words = " ".join(value for _, value in NAMES.findall(attributes))
    words = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", words).lower()
    found = OTHER_WORDS.intersection(re.findall(r"[a-z]+", re.sub(r"\b(?:no|without)[-_ ][a-z]+", "", words)))
    return bool(found - {"header"} if in_article else found)


def _step(tag: str, attributes: str) -> str:
    names = [value.strip("\"'") for name, value in NAMES.findall(attributes) if name.lower() == "class"]
    return ".".join([tag, *sorted(" ".join(names).split())])


def page_blocks(html: str, whole: bool = False) -> list[tuple[str, str]]:
    """The (path, text) of each block of a page, without elements marked as something else.

    An element that its names mark still counts if the article is in it.  With ``whole``
    all elements but scripts and styles count.  A path names the block's elements from the root.  Character references are
    decoded and white space is one space.
    """
    blocks: list[tuple[str, str]] = []
    stack: list[tuple[str, str, str]] = []  # tag, path, how it is left out: as marked, or as named only
    words: list[str] = []
    at, path, out = 0, "", ""

    def close(size: int) -> None:
        nonlocal path, out
        del stack[size:]
        path, out = (stack[-1][1], stack[-1][2]) if stack else ("", "")

    def finish() -> None:
        if text := " ".join(unescape("".join(words)).split()):
            blocks.append((path, text))
        words.clear()

    while token := TOKEN.search(html, at):
        if not out:
            words.append(html[at : token.start()])
        at = token.end()
        if token[2] is None:
            continue
        tag = token[2].lower()
        if tag in INLINE_TAGS and tag in VOID_TAGS:
            words.append(" " if tag == "br" else "")
            continue
        inline = tag in INLINE_TAGS
        if not inline:
            finish()
        if token[1]:
            for place in range(len(stack) - 1, -1, -1):
                if stack[place][0] == tag:
                    close(place)
                    break
                if inline and stack[place][0] not in INLINE_TAGS:
                    break
            continue
        if tag in RAW_TAGS:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag in VOID_TAGS:
            continue
        if not inline:
            ended = ENDS.get(tag, ()) if tag in ENDS else {"p"}
            for place in range(len(stack) - 1, -1, -1):
                if stack[place][0] in ended:
                    close(place)
                    break
                if stack[place][0] in SCOPES:
                    break
        if not whole:
            if tag in ("article", "main") and out == "named":
                out = ""
            if out != "marked" and _is_other(tag, token[3]):
                out = "marked"
            elif not out and _is_named_other(tag, token[3], _in_article(path)):
                out = "named"
        path = path if inline else f"{path}/{_step(tag, token[3])}"
        stack.append((tag, path, out))
    if not out:
        words.append(html[at:])
    finish()
    return blocks


def _in_article(path: str) -> bool:
    return re.search(r"/(?:article|main)(?=[./]|$)", path) is not None


def _is_own(path: str) -> bool:
    """Whether a block is a heading or paragraph directly in the article."""
    return re.search(r"/(?:article|main)(?:\.[^/]*)?/(?:h[1-6]|p)(?:\.[^/]*)?$", path) is not None


def main_text(html: str, low: frozenset[str] = frozenset()) -> str:
    """The blocks of a page's article, one per line, without branches named in ``low``.

    Headings and paragraphs directly in the article always stay, also if the site
    repeats them.  Without an article element, all of the page counts.  If every block lies in a
    low branch (pages of a site that repeats one text), the blocks stay.
    """
    blocks = page_blocks(html)
    blocks = [x for x in blocks if _in_article(x[0])] or blocks
    if low:
        blocks = [x for x in blocks if _is_own(x[0]) or low.isdisjoint(_branches(x[0]))] or blocks
    return "\n".join(text for _, text in blocks)


def _branches(path: str) -> list[str]:
    steps = path.split("/")[1:]
    return ["/" + "/".join(steps[: n + 1]) for n in range(len(steps))]


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def style_features(html: str) -> set[tuple[str, bool | None, int]]:
    """(path, whether it is presentation, digest) of each thing a page shows in each branch.

    One more row per branch, neither presentation nor content, stands for the page.
    """
    found, inside = set(), {}
    for path, text in page_blocks(html, whole=True):
        content = _digest(text)
        # What holds the whole page is no branch to remove.
        branches = [x for x in _branches(path) if not WHOLE.search(x)]
        for branch in branches:
            found.add((branch, False, content))
            found.add((branch, None, 0))
        for branch, below in zip(branches, branches[1:]):
            inside.setdefault(branch, []).append(below)
    for branch, below in inside.items():
        found.add((branch, True, _digest("\n".join(below))))
    return found


def low_branches(pages: DataFrame) -> DataFrame:
    """Per host, the branches of its style tree with low importance (host, low).

    With m pages in a branch, something shown on c of them has the entropy log(c)
    to the base m.  Content is important as far as its entropy is low; presentation
    as far as the pages differ in it.  Rows with the same url are one page.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            rows = []
            for host, page, html in zip(*(part.column(name).to_pylist() for name in ("host", "page", "html"))):
                rows += [(host, page, *x) for x in style_features(html or "")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)],
                names=["host", "page", "branch", "is_style", "feature"],
            )

    types = (pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.int64())
    page = F.xxhash64(F.coalesce("url", F.col("page_id").cast("string")))
    shown = pages.select("host", page.alias("page"), "html").mapInArrow(
        features, "host string, page bigint, branch string, is_style boolean, feature bigint"
    )
    counts = shown.groupBy("host", "branch", "is_style", "feature").agg(F.count_distinct("page").alias("c"))
    m = F.expr("sum(IF(is_style, c, 0))")
    branches = counts.groupBy("host", "branch").agg(
        F.expr("max(IF(is_style IS NULL, c, 0))").alias("pages"),
        m.alias("m"),
        F.expr("sum(IF(is_style, c * ln(c), 0))").alias("style_sum"),
        F.expr("count_if(is_style)").alias("styles"),
        F.expr("avg(IF(NOT is_style, ln(c), NULL))").alias("content_log"),
    )
    pages_of = F.greatest("pages", F.lit(2))
    content = 1 - F.col("content_log") / F.log(pages_of)
    style = F.when(F.col("m") > 1, 1 - F.col("style_sum") / (F.col("m") * F.log("m"))).otherwise(0)
    weight = F.pow(F.lit(DAMPING), F.col("styles"))
    importance = F.when(F.col("styles") == 0, content).otherwise((1 - weight) * style + weight * content)
    return (
        branches.where((pages_of >= LEAST_PAGES) & (importance < LEAST_IMPORTANCE))
        .groupBy("host")
        .agg(F.collect_list("branch").alias("low"))
    )


def extract_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    A null or empty page has an empty text.  Pages with a null url share one tree.
    Repeated rows are extracted one by one.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            lows = part.column("low").to_pylist()
            texts = [
                main_text(html or "", frozenset(low or ()))
                for html, low in zip(part.column("html").to_pylist(), lows)
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(x) for x in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    own = pages.select("page_id", "url", "html", host.alias("host"))
    low = written(spark, low_branches(own), "low-branches")
    kind = dict(own.dtypes)["page_id"]
    return own.join(low, "host", "left").select("page_id", "url", "html", "low").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars bigint"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark, read_table(spark, sf_dir, "pages"))
