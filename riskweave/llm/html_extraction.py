"""Main text of web pages, with the pages of a host agreeing on where it stands.

Every page looks for the container that holds its article whole and votes for
the path of that one.  Votes are counted per host, and each page is then read
again at its host's winning path.  A page on which that path does not occur uses
its own best container.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import broadcast_if_small, ship_package, written

# A comment, a raw-text element with all that it holds, or a tag; one that is cut off by the page's end counts too.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|title)\b[^>]*(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Share of the text in a page's own best container that the host's place must hold to be used instead.
LEAST_COVER = 0.5

#: Elements that hold other blocks; only these make up a path.
CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table tbody tr td figure blockquote fieldset dialog menu".split())
#: Elements inside a line of text: their tags leave no gap between words.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article, unless a form wraps the whole page.
FURNITURE = frozenset("nav footer aside form menu dialog fieldset head button select".split())
#: Words for menus, notices, adverts, forms and reader comments.  A class, id or role marks
#: furniture when it is made of these and of PLACE_WORDS alone: site-footer, but not has-sidebar.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer form login masthead menu menubar modal nav navbar navigation newsletter notice notices notification pager "
    "pagination popup promo promoted related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
PLACE_WORDS = frozenset(
    "area bar block bottom box button buttons container desktop email fixed global google group holder icons inner item items left link links list "
    "main mobile outer page panel post posts primary reader right secondary section site slot sticky sub top unit user wp wrap wrapper".split()
)
#: Furniture words that no layout gives to a wrapper of the page, however much text is inside.
NEVER_WRAPPERS = frozenset(
    "ad ads advert advertisement adverts advertising comment comments consent cookie cookies disqus replies reply respond".split()
)


@lru_cache(maxsize=10_000)
def _furniture_words(names: str) -> frozenset[str]:
    """The words of those names, parted by white space, that mark furniture."""
    found: set[str] = set()
    for name in names.split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if words <= FURNITURE_WORDS | PLACE_WORDS:
            found |= words & FURNITURE_WORDS
    return frozenset(found)


class Page:
    """Text runs of a page and the containers around them."""

    def __init__(self, source: str) -> None:
        self.parents, self.paths, self.tags = [0], [""], [""]
        self.runs: list[tuple[int, str]] = []  # container and text; an empty text is a gap between blocks
        self._linked: list[int] = []
        self._headed: set[int] = set()  # containers with a heading of their own
        self._titled: set[int] = set()  # those with an unlinked h1; a linked one may be the site's name
        marks = [""]  # "furniture", or "wrapper" for what is furniture unless it wraps the page
        stack: list[tuple[str, int]] = []
        at, last, in_link, heading = 0, 0, False, ""
        for found in _MARKUP.finditer(source):
            if found.start() > last:
                self._add(at, source[last : found.start()], in_link, heading)
            last = found.end()
            tag = (found["tag"] or "").lower()
            if not tag:
                continue
            if tag == "a":
                in_link = not found["close"]
            if tag not in INLINE:
                self._add(at, "", False, "")
                heading = tag if tag in HEADINGS and not found["close"] else ""
            if tag not in CONTAINERS and tag not in FURNITURE or tag in VOID:
                continue
            if found["close"]:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                if depth is not None:
                    at = stack[depth][1]
                    del stack[depth:]
                continue
            names = {n.lower(): v.strip("\"'").lower() for n, v in _NAMES.findall(found["rest"])}
            words = _furniture_words(" ".join(names.values()))
            stack.append((tag, at))
            # A header inside the article holds its title; one of the page holds the site's.
            site_header = tag == "header" and not any(t in ("article", "main") for t, _ in stack)
            if tag in ("html", "body", "article", "main"):
                marks.append("")
            elif site_header or (tag in FURNITURE and tag not in ("form", "fieldset")) or words & NEVER_WRAPPERS:
                marks.append("furniture")
            else:
                marks.append("wrapper" if words or tag in FURNITURE else "")
            kind = ".".join([tag, *sorted(re.sub(r"\d+", "", names.get("class", "")).split())])
            self.parents.append(at)
            self.paths.append(f"{self.paths[at]}/{kind}")
            self.tags.append(tag)
            at = len(self.parents) - 1
        if last < len(source):
            self._add(at, source[last:], in_link, heading)
        self.furniture = self._find_furniture(marks)

    def _add(self, container: int, text: str, in_link: bool, heading: str) -> None:
        self.runs.append((container, text))
        if not text or text.isspace():
            self._linked.append(0)
            return
        self._linked.append(-len(text) if in_link and not heading else len(text))
        if heading:
            self._headed.add(container)
            if heading == "h1" and not in_link:
                self._titled.add(container)

    def _find_furniture(self, marks: list[str]) -> list[bool]:
        """For each container, whether it is furniture or inside some.

        A marked container wraps the page, and is none, if it holds the main
        element.  It also does if it holds most of the text and every article
        element, or, on a page without these, the h1 or all text there is.
        """
        fixed, marked = [mark == "furniture" for mark in marks], [mark != "" for mark in marks]
        for i in range(1, len(marks)):
            fixed[i] |= fixed[self.parents[i]]
            marked[i] |= marked[self.parents[i]]
        if "wrapper" not in marks:
            return fixed
        sizes = [0] * len(marks)
        for (container, _), score in zip(self.runs, self._linked):
            sizes[container] += max(0, score) if not fixed[container] else 0
        bare = not any(size for size, inside in zip(sizes, marked) if not inside)
        mains, articles = ([int(tag == wanted and not out) for tag, out in zip(self.tags, fixed)] for wanted in ("main", "article"))
        titles = [int(i in self._titled and not out) for i, out in enumerate(fixed)]
        for i in range(len(marks) - 1, 0, -1):
            for counts in (sizes, mains, articles, titles):
                counts[self.parents[i]] += counts[i]
        furniture = fixed
        for i in range(1, len(marks)):
            if marks[i] == "wrapper" and not mains[i]:
                whole = articles[i] == articles[0] if articles[0] else bare or titles[i] > 0
                furniture[i] |= not (whole and 2 * sizes[i] > sizes[0])
            furniture[i] |= furniture[self.parents[i]]
        return furniture

    def _within(self, own: set[int]) -> list[bool]:
        """For each container, whether it or one inside it is among these and no furniture."""
        found = [i in own and not self.furniture[i] for i in range(len(self.parents))]
        for i in range(len(found) - 1, 0, -1):
            found[self.parents[i]] |= found[i]
        return found

    def best_path(self) -> tuple[str, int]:
        """Path and score of the container that holds the article whole.

        An article or main element with most of the text is taken, or what joins
        it to the h1 if it has no heading.  From there, or from the top of a page
        without one, the way leads down while all that stays behind is furniture
        or mostly links, and never into an article element's parts.
        """
        scores, sizes = [0] * len(self.parents), [0] * len(self.parents)
        for (container, _), score in zip(self.runs, self._linked):
            sizes[container] += abs(score)
            scores[container] += 0 if self.furniture[container] else score
        headed, titled = self._within(self._headed), self._within(self._titled)
        # Parts of a container with text of the article: its own lines and the containers in it.
        parts = [int(score > 0 or (i in self._titled and not self.furniture[i])) for i, score in enumerate(scores)]
        inner = [0] * len(scores)
        for i in range(len(scores) - 1, 0, -1):
            above = self.parents[i]
            scores[above] += scores[i]
            sizes[above] += sizes[i]
            if scores[i] > 0 or titled[i]:
                parts[above] += 1
                inner[above] = i
        best = next((i for i, tag in enumerate(self.tags) if tag in ("article", "main") and scores[i] > max(0, 0.6 * scores[0])), 0)
        if titled[0] and not headed[best]:
            while not titled[best]:
                best = self.parents[best]
        at = best
        while self.tags[at] != "article" and parts[at] == 1 and inner[at]:
            if sizes[inner[at]] < sizes[at]:
                best = inner[at]
            at = inner[at]
        return self.paths[best], scores[best]

    def text_at(self, path: str) -> str | None:
        """The text of all containers with this path, or None if there are none."""
        inside = [False] * len(self.parents)
        for i, own in enumerate(self.paths):
            inside[i] = own == path or (i > 0 and inside[self.parents[i]])
        if not any(inside):
            return None
        text = "".join(text if text else "\n" for container, text in self.runs if inside[container] and not (text and self.furniture[container]))
        return " ".join(html.unescape(text).split())


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: page_id, url and text, the article alone in page order.

    A null or empty page has an empty text.  Pages without a readable host, null
    urls among them, use their own best container, and so do pages of another layout,
    where the host's place holds less than half as much text.  Hosts whose paths tie take
    the path with more text, then the first in order.  Null ids and repeated rows
    are read like any other; an empty table gives an empty result.  Other columns
    are not read.
    """
    ship_package(pages.sparkSession)
    url = F.col(url_column)
    host = F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))
    source = pages.select(F.col(id_column).cast("long").alias("page_id"), url.alias("url"), host.alias("host"), F.col(html_column).alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [Page(source.as_py() or "").best_path() for source in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["host"], pa.array([p for p, _ in best], pa.string()), pa.array([s for _, s in best], pa.int64())], ["host", "path", "score"]
            )

    votes = source.filter("host is not null").select("host", "html").mapInArrow(vote, "host string, path string, score long").filter("score > 0")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum("score").alias("score"))
    winners = counted.groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), -F.col("score"), F.col("path"))).alias("path"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, path in zip(batch["html"], batch["path"]):
                page = Page(source.as_py() or "")
                shared = page.text_at(path.as_py()) if path.is_valid else None
                own = page.text_at(page.best_path()[0])
                texts.append(own if shared is None or len(shared) < LEAST_COVER * len(own) else shared)
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    located = source.join(broadcast_if_small(written(winners, "host-paths")), "host", "left")
    return located.select("page_id", "url", "html", "path").mapInArrow(read, "page_id long, url string, text string")


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, with its length in characters."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
