"""Main text of web pages by a minimum cut between content and boilerplate.

A page becomes a list of text blocks. What a block looks like and where it stands give the cost of
calling it content or boilerplate, the capacities of its edges to source and sink. Neighbours and
blocks of the same parent are joined by smoothing edges. The minimum cut is the cheapest labelling.
"""

import html
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.sources.tables import read_table

_TOKEN = regex.compile(
    r"<!--(?:.*?-->|.*+)|<[!?][^>]*+>?|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^\"'>]|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|$)", regex.S
)
_HINT = regex.compile(r"\b(class|id|role|style|type)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))|\b(hidden)\b", regex.I)

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no text of the page.
SKIPPED = frozenset("script style title noscript template svg iframe object canvas audio video textarea select button head".split())
#: Elements whose content has no tags.
RAW = frozenset("script style title textarea iframe noscript".split())
_RAW_END = {name: regex.compile(rf"</{name}\s*>", regex.I) for name in RAW}
#: Elements inside a line of text; any other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr math annotation annotation-xml maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
    "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: Those that part the words before and after them.
SPACED = frozenset("br annotation annotation-xml mspace mtd mtr".split())
#: Elements that an opening block ends when they were left open.
CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Cost of the wrong label that an element adds for the blocks inside it: above 0 for content.
LANDMARKS = {"article": 6.0, "main": 6.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0, "dialog": -12.0, "header": -3.0}
#: Words in class, id or role that mark boilerplate, and what they add.
HINTS = frozenset(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer gdpr "
    "header login masthead menu menubar modal nav navbar navigation newsletter notice notices pagination popup promo promoted recommended related "
    "replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget complementary contentinfo alert".split()
)
HINT_COST = -12.0
#: Hints for what reads like an article. Inside one, an id may also be the anchor of a section about advertising.
REPLIES = frozenset("comment comments disqus replies reply".split())
PROMOTION = frozenset(
    "ad ads adv advert advertisement advertising consent cookie cookies gdpr newsletter promo promoted signup sponsor sponsored subscribe".split()
)
#: Words that leave a hint beside them its meaning, as in "site-footer", and words that tell of another element, as in "has-sidebar".
PLAIN = frozenset("area bar block box container global inner item items links list outer page panel primary secondary section site wrap wrapper".split())
ELSEWHERE = frozenset("has no not with without".split())
#: The most that elements add up to around a hint that text and links may outweigh, inside content and elsewhere.
DOUBT_INSIDE, DOUBT = 1.0, -1.0
CONTENT_HINTS = frozenset("article content entry main post story body text".split())
#: Cost of parting neighbouring blocks, with the same parent element and otherwise.
SAME_PARENT, NEIGHBOUR = 1.5, 0.25


@dataclass
class Block:
    text: str
    parent: int
    score: float


def _element_score(name: str, rest: str, outer: float) -> float:
    """What an element adds for the blocks inside it to ``outer``, the score of the elements around it.

    A class or id that names boilerplate decides outside of content. Inside, and where the hint is only
    part of a name such as "related-work", it takes the lead away and leaves the choice to the text.
    """
    score = landmark = LANDMARKS.get(name, 0.0)
    if not rest or name in ("html", "body"):
        return score
    inside, doubt = outer + landmark > 0, False
    for key, *values, hidden in _HINT.findall(rest):
        key, value = key.lower(), "".join(values).lower()
        if hidden or key == "style" and regex.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return HINT_COST
        if key not in ("class", "id", "role") or key == "id" and name in HEADINGS:
            continue
        for term in value.split():
            words = set(regex.findall(r"[a-z]+", term))
            if words & HINTS and not words & ELSEWHERE:
                sure = not inside or key == "role" or words & REPLIES or key == "class" and words & PROMOTION
                if sure and words <= HINTS | PLAIN | CONTENT_HINTS:
                    return HINT_COST
                doubt = True
            elif words & CONTENT_HINTS:
                score = max(score, 3.0)
    return min(outer + landmark, DOUBT_INSIDE if inside else DOUBT) - outer if doubt else score


def _block_score(text: str, linked: int, heading: bool) -> float:
    """What length, sentences and links say about a block."""
    words = text.count(" ") + 1
    score = min(words, 40) / 20 - 0.75 + (0.5 if regex.search(r"[.!?…:;]", text) else 0.0) + heading
    return score - 4.0 * linked / len(text)


class _OpenElements:
    """The open elements of a page. Questions about them cost the same at any depth of nesting."""

    def __init__(self) -> None:
        #: Name, number and summed score of each; then whether its innermost block is a heading, and the number of that block's parent.
        self.stack = [("", 0, 0.0, False, 0)]
        self.names: Counter[str] = Counter()
        self.skipped = 0

    def push(self, name: str, number: int, score: float) -> None:
        block = self.stack[-1][3:] if name in INLINE else (name in ("h1", "h2", "h3"), self.stack[-1][1])
        self.stack.append((name, number, score, *block))
        self.names[name] += 1
        self.skipped += name in SKIPPED

    def pop(self) -> None:
        name = self.stack.pop()[0]
        self.names[name] -= 1
        self.skipped -= name in SKIPPED

    def close(self, name: str) -> None:
        """Close the innermost element of this name and all inside it, if there is one."""
        if self.names[name]:
            while self.stack[-1][0] != name:
                self.pop()
            self.pop()


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order; broken markup is read as far as it makes sense."""
    out: list[Block] = []
    opened = _OpenElements()
    parts: list[str] = []
    linked = number = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            *_, score, heading, parent = opened.stack[-1]
            out.append(Block(text, parent, max(-30.0, min(30.0, score)) + _block_score(text, min(linked, len(text)), heading)))
        parts.clear()
        linked = 0

    while at < len(page):
        found = _TOKEN.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text and not opened.skipped:
            parts.append(text)
            if opened.names["a"]:
                linked += len(text)
        if not found:
            break
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            flush()
        elif name in SPACED:
            parts.append(" ")
        if found["close"]:
            opened.close(name)
            continue
        if name not in INLINE:
            opened.close("p")
        if name in CLOSED_BY_SAME and opened.stack[-1][0] == name:
            opened.pop()
        if name == "body":
            outer = [s for s in opened.stack[1:] if s[0] == "html"]
            opened = _OpenElements()
            for element in outer:
                opened.push(*element[:3])
        if name in RAW:
            end = _RAW_END[name].search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not found["rest"].endswith("/"):
            number += 1
            outer_score = opened.stack[-1][2]
            score = _element_score(name, found["rest"], outer_score)
            opened.push(name, number, outer_score + (score if name != "header" or outer_score <= 0 else 0.0))
    flush()
    return out


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    Node k has an edge of ``scores[k]`` from the source, or of its negative to the sink; ``edges``
    join two nodes in both directions. Each node sends its flow to the nearest node with room.
    Where a search finds none, no later one can either, so those nodes are not searched again.
    """
    links: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in edges:
        links[a][b] = links[a].get(b, 0.0) + capacity
        links[b][a] = links[b].get(a, 0.0) + capacity
    left, closed = list(scores), [False] * len(scores)

    def search(starts: list[int]) -> tuple[dict[int, int], int | None]:
        """The nodes reached, each with the one before it, and the first with room for flow."""
        came = dict.fromkeys(starts, -1)
        queue = deque(starts)
        while queue:
            k = queue.popleft()
            for n, capacity in links[k].items():
                if capacity > 1e-9 and n not in came and not closed[n]:
                    came[n] = k
                    if left[n] < -1e-9:
                        return came, n
                    queue.append(n)
        return came, None

    for start in range(len(scores)):
        while left[start] > 1e-9 and not closed[start]:
            came, end = search([start])
            if end is None:
                for k in came:
                    closed[k] = True
                break
            path = [end]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(left[start], -left[end], *(links[a][b] for a, b in steps))
            left[start] -= flow
            left[end] += flow
            for a, b in steps:
                links[a][b] -= flow
                links[b][a] += flow
    closed = [False] * len(scores)
    kept, _ = search([k for k, rest in enumerate(left) if rest > 1e-9])
    return [k in kept for k in range(len(scores))]


def main_text(page: str | None) -> str:
    """The blocks labelled as content, joined by line breaks."""
    blocks = blocks_of(page or "")
    edges, latest = [], {}
    for k, block in enumerate(blocks):
        if block.parent in latest:
            edges.append((latest[block.parent], k, SAME_PARENT))
        if k and latest.get(block.parent) != k - 1:
            edges.append((k - 1, k, NEIGHBOUR))
        latest[block.parent] = k
    kept = minimum_cut([b.score for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", markup: str = "html") -> DataFrame:
    """Per page: ``page_id``, ``url`` and ``text``.

    ``text`` has the article without menus, headers, footers, sidebars, notices, adverts, forms and
    reader comments: one line per block, character references decoded, white space inside a block
    turned into one space. A null or empty page, or one without content, has empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py()) for p in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    chosen = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), F.col(markup).alias("html"))
    return chosen.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))
