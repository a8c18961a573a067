"""Main text of web pages, taken from the containers that the pages of a host agree on.

Every page scores its containers by the running text they hold, and widens the best one to the containers around
it that add a headline or more running text. The tag-and-class path of the result, with digits generalised, is the
page's vote. The pages are then extracted again, each from the path with most votes in its host that covers most of
its own article, as a host may have several templates. A page that no voted path fits keeps its own best container
if that holds sentences; a long box of other text does not replace the short article on the host's path.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

# Comments, elements whose content is no page text, tags with quoted attributes, and other markup. A quote opens a
# value only after "=" and if it is closed again; any other is a plain character of the tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title|select|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)>|<[!?/a-z][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"([a-z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
CONTAINERS = frozenset("""html head body main article section div table tbody tr td ul ol dl nav header footer aside form
dialog menu details""".split())
INLINE = frozenset("""a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u
var wbr""".split())
# Elements without content, and headings, which stay whatever their names.
NEVER_PARTS = frozenset("""area base br col embed hr img input link meta source track wbr h1 h2 h3 h4 h5 h6 a""".split())
# Open elements that a new one of these tags ends, as far up as the table around it.
IMPLIED_ENDS = {"td": {"td"}, "tr": {"tr", "td"}, "tbody": {"tbody", "tr", "td"}}
LEFT_OUT = frozenset("nav footer aside dialog menu".split())
# Class, id and role words of page parts that are not the article.
PARTS = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|notification|popup|modal|newsletter|subscribe|"
    r"sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|toolbar|comments?|replies|disqus|footer|header|masthead|share|social|"
    r"related|recommended|widget|search|login|contentinfo|complementary)(?=$|[\s_-])", re.I)
# Those that also name the layout around an article, as in "has-sidebar".
LAYOUT = frozenset("sidebar side menu nav navbar navigation toolbar header masthead footer share social widget search login banner".split())
HEADERS = frozenset(["header", "masthead"])
# Layout words that on a paragraph, figure or piece of text only say where it stands.
PLACES = LAYOUT - {"share", "social", "widget", "banner"}
# What a container is: page text, the layout or some other part by its name, a part by its tag, or never text.
TEXT, BY_LAYOUT, BY_NAME, BY_TAG, NEVER = range(5)
LONGEST_PATH = 300
SENTENCE_END = re.compile(r"[.!?\u2026](?=\s|$)|[\u3002\uff01\uff1f]")
# A page's own container is an article, whatever its host says, from so many sentences on.
LEAST_SENTENCES = 5
# Share of a container's score that also counts for the one around it.
PASSED_ON = 0.7
FAVOURED = {"article": 1.5, "main": 1.2}
# Text around the best container belongs to the article if it is this share of it, and at most half of it links.
LEAST_ADDED = 0.1


def _given(attributes: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}


def _names(given: dict[str, str]) -> str:
    return " ".join(given.get(name, "") for name in ("class", "id", "role"))


def _hidden(given: dict[str, str]) -> bool:
    return "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")


class _Page:
    """Containers of one page, each with its path, its parent and whether it is left out, and the text in them."""

    def __init__(self, source: str) -> None:
        self.paths, self.tags, self.parents, self.parts, self.named = [""], [""], [0], [TEXT], [False]
        self.inside = [False]
        self.texts: list[tuple[int, str]] = []
        self.links, self.headlines = [0], [0]
        open_, at, linked = [0], 0, False
        for mark in MARKUP.finditer(source):
            if mark.start() > at:
                self.texts.append((open_[-1], html.unescape(source[at:mark.start()])))
                self.links[open_[-1]] += len(self.texts[-1][1].strip()) if linked else 0
            at, tag = mark.end(), (mark["tag"] or "").lower()
            if tag and tag not in INLINE:
                self.texts.append((open_[-1], " "))
            if tag == "a":
                linked = not mark["end"]
            elif tag == "h1":
                self.headlines[open_[-1]] += not mark["end"]
            if not tag:
                continue
            if self.tags[open_[-1]] == "p" and tag not in INLINE and not mark["end"]:
                # A paragraph ends where the next block starts.
                open_.pop()
            if tag not in CONTAINERS and self.tags[open_[-1]] != tag and (mark["end"] or not self._is_part(tag, mark["attributes"])):
                continue
            if mark["end"]:
                depth = next((d for d in range(len(open_) - 1, 0, -1) if self.tags[open_[d]] == tag), None)
                del open_[depth or len(open_):]
                continue
            while self.tags[open_[-1]] in IMPLIED_ENDS.get(tag, ()):
                open_.pop()
            if not mark["attributes"].endswith("/"):
                open_.append(self._add(tag, mark["attributes"], open_[-1]))
        self.texts.append((open_[-1], html.unescape(source[at:])))
        self.left_out = self._left_out()

    def _is_part(self, tag: str, attributes: str) -> bool:
        """Whether an element that is no container is an advert, a notice or another part that is not the article."""
        if not attributes or tag in NEVER_PARTS:
            return False
        given = _given(attributes)
        return _hidden(given) or bool({name.lower() for name in PARTS.findall(_names(given))} - PLACES)

    def _add(self, tag: str, attributes: str, parent: int) -> int:
        given = _given(attributes)
        inside = self.inside[parent]
        found = {name.lower() for name in PARTS.findall(_names(given))}
        # The header of an article holds its headline.
        found -= HEADERS if inside else frozenset()
        if _hidden(given) or tag == "head" or tag not in CONTAINERS:
            part = NEVER
        elif tag in LEFT_OUT:
            part = BY_TAG
        elif tag in ("html", "body", *FAVOURED) or not (found or tag == "form" or (tag == "header" and not inside)):
            part = TEXT
        else:
            part = BY_LAYOUT if found <= LAYOUT else BY_NAME
        own = ".".join([tag, *sorted(re.sub(r"\d+", "0", given.get("class", "")).split())])
        path = f"{self.paths[parent]}>{own}"
        # A long path is known by its hash, which its children extend, so deep pages take no more memory than flat ones.
        self.paths.append(path if len(path) <= LONGEST_PATH else xxhash.xxh3_128_hexdigest(path))
        self.inside.append(inside or tag in FAVOURED)
        self.tags.append(tag)
        self.parents.append(parent)
        self.links.append(0)
        self.headlines.append(0)
        self.parts.append(part)
        self.named.append(bool(found))
        return len(self.paths) - 1

    def _left_out(self) -> list[bool]:
        """Whether each container is left out: parts of the page are, unless they are wrapped around the article.

        A wrapper holds the main element, an article longer than all text outside such parts, or most of the page's
        running text. A part named for something else than layout, such as comments, must hold all of that text.
        """
        nodes, parents, parts = range(1, len(self.paths)), self.parents, self.parts
        if not any(parts):
            return [False] * len(parts)
        # Text outside parts by tag, and what of it is also outside parts named for something else than layout.
        held, running = [0] * len(parts), [0] * len(parts)
        highest = list(parts)
        for node in nodes:
            highest[node] = max(highest[parents[node]], parts[node])
        outside = 0
        for node, text in self.texts:
            size = len(text.strip())
            held[node] += size if highest[node] < BY_TAG else 0
            running[node] += size if highest[node] < BY_NAME else 0
            outside += size if highest[node] == TEXT else 0
        for node in reversed(nodes):
            held[parents[node]] += held[node]
            running[parents[node]] += running[node]
        share = running if running[0] else held
        articles = [n for n in nodes if self.tags[n] == "article" and not self.named[n] and held[n] > outside]
        wrapped, around = [False] * len(parts), [False] * len(parts)
        for node in [n for n in nodes if self.tags[n] == "main"]:
            while node and not wrapped[node]:
                wrapped[node], node = True, parents[node]
        node = max(articles, key=held.__getitem__, default=0)
        while node:
            around[node], node = True, parents[node]
        out = [False] * len(parts)
        for node in nodes:
            most = 2 * share[node] > share[0] if parts[node] == BY_LAYOUT else held[node] == held[0] > 0
            wrapper = parts[node] != NEVER and (wrapped[node] or (parts[node] < BY_TAG and (around[node] or most)))
            out[node] = out[parents[node]] or (parts[node] != TEXT and not wrapper)
        return out

    def best(self) -> str:
        """The path of the container with the highest score, widened to the whole article."""
        sizes = [0] * len(self.paths)
        for node, text in self.texts:
            if not self.left_out[node]:
                sizes[node] += len(text.strip())
        links, headlines = ([0 if out else n for n, out in zip(own, self.left_out)] for own in (self.links, self.headlines))
        scores = [float(size) for size in sizes]
        for node in range(len(scores) - 1, 0, -1):
            scores[self.parents[node]] += PASSED_ON * scores[node]
            for sums in (sizes, links, headlines):
                sums[self.parents[node]] += sums[node]
        best = node = max(range(len(scores)), key=lambda n: (scores[n] * FAVOURED.get(self.tags[n], 1), -n))
        while node and self.tags[node] not in FAVOURED:
            node = self.parents[node]
            added = sizes[node] - sizes[best]
            headline = headlines[node] and not headlines[best]
            if added and 2 * (links[node] - links[best]) <= added and (headline or added >= LEAST_ADDED * sizes[best]):
                best = node
        return self.paths[best]

    def article(self, paths: list[str]) -> str:
        """The text on the first path that covers most of the page's own article, else that article.

        If the article hardly has sentences, it may be a list or a box, and the first path with text counts.
        """
        own, present, first = self.text(self.best()), set(self.paths), ""
        for path in paths:
            text = self.text(path) if path in present else ""
            if 2 * len(text) > len(own):
                return text
            first = first or text
        return own if len(SENTENCE_END.findall(own)) >= LEAST_SENTENCES else first or own

    def text(self, path: str) -> str:
        """The text on a path, white space joined, without the parts left out."""
        chosen = [False] * len(self.paths)
        for node, own in enumerate(self.paths):
            chosen[node] = own == path or (node > 0 and chosen[self.parents[node]])
        return " ".join("".join(text for node, text in self.texts if chosen[node] and not self.left_out[node]).split())


def host_paths(pages: DataFrame) -> DataFrame:
    """The paths of each host, most votes first: ``(host, paths)``. Votes are counted before they are shuffled.

    Besides the first, only paths that several pages voted for count as a template of the host.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes: dict[tuple[str, str], int] = defaultdict(int)
        for batch in batches:
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
                if source.as_py():
                    votes[host, _Page(source.as_py()).best()] += 1
        columns = [pa.array([key[side] for key in votes], pa.string()) for side in (0, 1)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(votes.values(), pa.int64())], ["host", "path", "votes"])

    votes = pages.select(_host(), "html").mapInArrow(run, "host string, path string, votes long")
    counted = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    ranked = F.reverse(F.array_sort(F.collect_list(F.when(F.col("votes") > 1, F.struct("votes", "path")))))
    first = F.max(F.struct("votes", "path"))
    return counted.groupBy("host").agg(F.array_distinct(F.concat(F.array(first), ranked))["path"].alias("paths"))


def _host() -> Column:
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return F.coalesce(host, F.lit("")).alias("host")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    The text is the article with its headings; menus, page headers and footers, sidebars, notices, adverts,
    forms, scripts and reader comments are left out, character references are decoded, and every run of white
    space is one space. A null or empty page has an empty text. Pages without a readable url share one vote.
    The planner sends the stored winners to all tasks only if they are small, and else joins by host, where a
    host with very many pages is split.
    """
    winners = cut_lineage(host_paths(pages), "hosts")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, paths in zip(batch.column(2), batch.column(3).to_pylist()):
                texts.append(_Page(source.as_py() or "").article(paths or []))
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    joined = pages.select("page_id", "url", "html", _host()).join(winners, "host", "left").select("page_id", "url", "html", "paths")
    return joined.mapInArrow(run, "page_id long, url string, text string, n_chars long")
