"""Main text of web pages by the ratios of their tag paths.

Every piece of text hangs on a path of tags from the root. Paths that carry the article have much
text and much punctuation for each piece; menus and notices have little. Both ratios are taken
per path, smoothed over the page, multiplied and compared with the page's spread. Names such as
"sidebar" lower the score of what is inside. The paths above the threshold select the content nodes:
the elements whose text they carry. All blocks in these are the text, as are headings and
sentences beside them; what is set apart by its element or name, and links outside, are not.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventmart.llm.words import slices

_TOKENS = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|[^<]+|<", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: Elements whose content is no text of the page.
RAW = frozenset("script style noscript template textarea title iframe svg math object canvas head select".split())
#: Those whose content is no markup: it lasts until the closing tag, whatever stands before it.
_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I) for tag in "script style noscript textarea title iframe".split()}
#: What may stand in a head; any other element ends it.
IN_HEAD = frozenset("base link meta noscript object script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that set text apart from the article.
ASIDE = frozenset("nav footer aside button dialog menu".split())
#: Words in a class or id that often do, as do forms and page headers; each such element multiplies the score by NAMED_WEIGHT.
NAMED_WEIGHT = 0.25
ASIDE_NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo|comments?|disqus|replies|nav|navbar|navigation|menu|breadcrumbs?
|sidebar|side|footer|header|masthead|cookies?|consent|gdpr|notices?|popup|modal|newsletter|subscribe|subscription|signup|login|share|sharing|social|related|recommended|widget|toolbar)(?=$|[\s_-])""".replace("\n", ""), re.I)
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


#: Elements that hold text but no part of a page.
_LEAVES = frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary td th tr ul ol dl table tbody thead tfoot blockquote".split())
_LISTS = frozenset("ul ol dl table select".split())
_MARKS = ".,;:!?"


@dataclass(eq=False)
class Element:
    """An element of a page. What depends on the elements around it is worked out as it opens."""

    tag: str
    parent: Element | None = None
    path: int = 0
    aside: bool = False
    named: bool = False
    article: bool = False
    block: Element | None = None
    weight: float = 1.0
    linked: bool = False
    in_article: bool = False


@dataclass
class Block:
    element: Element
    text: str
    linked: float


def read_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Blocks of text in page order, and all elements in the order in which they open."""
    root = Element("")
    root.block = root
    stack, elements, blocks, parts, raw = [root], [root], [], [], ""
    open_tags, paths, linked = Counter(), {}, [0, 0]

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(Block(stack[-1].block, text, linked[1] / max(1, linked[0])))
        linked[:] = 0, 0

    def close(upto: int) -> None:
        if any(e.tag in BLOCKS for e in stack[upto:]):
            flush()
        open_tags.subtract(e.tag for e in stack[upto:])
        del stack[upto:]

    def close_last(tags: set[str], within: frozenset[str] = frozenset()) -> None:
        """Close the outermost open element of these tags that no element of `within` encloses further in."""
        if any(open_tags[t] for t in tags):
            at = 0
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in within:
                    break
                if stack[i].tag in tags:
                    at = i
                    if not within:
                        break
            if at:
                close(at)

    at_token = 0
    while token := _TOKENS.match(page, at_token):
        end, tag, at_token = token[1], (token[2] or "").lower(), token.end()
        if raw == "head" and not end and (tag not in IN_HEAD if tag else token[0][:2] not in ("<!", "<?") and token[0].strip()):
            raw = ""
        if tag in _ENDS and not end and not token[3].endswith("/"):
            closing = _ENDS[tag].search(page, at_token)
            at_token = closing.end() if closing else len(page)
        elif raw:
            raw = "" if end and tag == raw else raw
        elif not tag:
            if token[0][:2] not in ("<!", "<?"):
                parts.append(token[0])
                size = len(token[0].strip())
                linked[0] += size
                linked[1] += size * stack[-1].linked
        elif end:
            close_last({tag})
        elif tag in RAW:
            raw = tag if not token[3].endswith("/") else ""
        elif tag in VOID:
            if tag == "hr":
                flush()
            parts.append(" ")
        else:
            if tag in BLOCKS:
                flush()
                close_last({"p"})
            if tag in CLOSED_BY:
                close_last(CLOSED_BY[tag], _LISTS)
            names = " ".join(n.strip("\"'") for n in _NAMES.findall(token[3]))
            parent, article, telling = stack[-1], tag in ("article", "main"), bool(ASIDE_NAMES.search(names))
            named = tag == "form" or (tag == "header" and not parent.in_article) or (telling and not article and tag not in ("html", "body"))
            element = Element(
                tag, parent, paths.setdefault((parent.path, tag, names), len(paths) + 1), parent.aside or tag in ASIDE or bool(_HIDDEN.search(token[3])),
                named, article and not telling, None, parent.weight * (NAMED_WEIGHT if named else 1), parent.linked or tag == "a", parent.in_article or article)
            element.block = element if tag in BLOCKS else parent.block
            stack.append(element)
            elements.append(element)
            open_tags[tag] += 1
    flush()
    return blocks, elements


def _totals(elements: list[Element], sizes: dict[Element, float]) -> dict[Element, float]:
    """What the blocks of each element and of those inside it add up to."""
    total = defaultdict(float, sizes)
    for e in reversed(elements[1:]):
        if e in total:
            total[e.parent] += total[e]
    return total


def _inside(elements: list[Element], chosen: set[Element]) -> set[Element]:
    """The chosen elements and all that they hold."""
    within = set(chosen)
    for e in elements[1:]:
        if e.parent in within:
            within.add(e)
    return within


def _sum(pairs: Iterator[tuple[Element, float]]) -> dict[Element, float]:
    sizes: dict[Element, float] = defaultdict(float)
    for element, size in pairs:
        sizes[element] += size
    return sizes


def _set_apart(elements: list[Element], blocks: list[Block], high: np.ndarray) -> set[Element]:
    """Named elements that are no part of the content.

    Those stay in that hold a main element, the longest article, or most of the text on paths with
    high ratios (`high`, by block) that has punctuation. Each name around a text lowers its share.
    """
    found = _totals(elements, _sum((b.element, len(b.text) * b.element.weight * (h and any(m in b.text for m in _MARKS))) for b, h in zip(blocks, high)))
    length = _totals(elements, _sum((b.element, len(b.text)) for b in blocks))
    longest = max((e for e in elements if e.article and e.tag == "article"), key=lambda e: length[e], default=None)
    held = _totals(elements, {e: 1 for e in elements if e is longest or (e.article and e.tag == "main" and length[e])})
    return {e for e in elements if e.named and not held[e] and 2 * found[e] <= found[elements[0]]}


def content_blocks(blocks: list[Block], elements: list[Element]) -> list[Block]:
    """The blocks of the content nodes, and headings and sentences that no other element sets apart."""
    if all(b.element.aside for b in blocks):
        return []
    text, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for b in blocks:
        text[b.element.path] += len(b.text)
        marks[b.element.path] += sum(map(b.text.count, _MARKS))
        count[b.element.path] += 1
    ratio = np.array([[text[p] / count[p], 1 + marks[p] / count[p]] for p in (b.element.path for b in blocks)])
    near = np.array([0.25, 0.5, 0.25])
    smooth = np.stack([np.convolve(np.pad(r, 1, "edge"), near, "valid") for r in ratio.T])
    fused = smooth[0] * smooth[1] * np.array([b.element.weight for b in blocks])
    inside = np.array([not b.element.aside for b in blocks])
    apart = _inside(elements, _set_apart(elements, [b for b in blocks if not b.element.aside], (fused >= min(fused.std(), fused[inside].max()))[inside]))
    inside &= [b.element not in apart for b in blocks]
    if not inside.any():
        return []
    limit = min(fused.std(), fused[inside].max())
    chosen = {b.element.path for b, f, ok in zip(blocks, fused, inside) if ok and f >= limit}

    def node(e: Element) -> Element:
        while e.tag in _LEAVES:
            e = e.parent
        return e

    on_path = [b for b, ok in zip(blocks, inside) if ok and b.element.path in chosen]
    nodes = _inside(elements, {n for b in on_path if (n := node(b.element)).tag not in ("", "html", "body")})
    # Where articles hold most of the content, the rest of the page is none, but for its title.
    size = _totals(elements, _sum((b.element, len(b.text)) for b in on_path))
    for tag in ("article", "main"):
        own = _inside(elements, {e for e in elements if e.article and e.tag == tag})
        if 2 * sum(len(b.text) for b in on_path if b.element in own) > size[elements[0]]:
            return [b for b, ok in zip(blocks, inside) if ok and (b.element in own or (b.element.tag == "h1" and b.linked < 0.5))]
    return [b for b, ok in zip(blocks, inside) if ok and (b.element in nodes or b.linked < 0.5)]


def main_text(page: str | None) -> str:
    """The article of one page, a line for each block."""
    return "\n".join(b.text for b in content_blocks(*read_blocks(page or "")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of each row of pages(page_id, url, html): page_id, url, text, n_chars.

    One line per block, white space collapsed and character references decoded. Null and empty
    pages, and pages without an article, give an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column="html"):
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
