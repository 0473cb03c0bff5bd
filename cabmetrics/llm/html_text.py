"""Main text of web pages by inference on a tree-structured graphical model.

The elements of a page form a tree in which each is either content or not.
How likely an element is content depends on its tag, the words in its class,
id and role, how much text it holds and how much of that is links, and on its
parent.  Messages passed up from the leaves and down from the root (sum-product)
give every element's exact marginal; text whose element is more likely content
than not is kept.  The potentials are counted on the labelled pages of
``labelled_pages`` when a job starts.

Blocks come in page order, an empty line between them, with character references
decoded and white space reduced to single spaces.  Markup, scripts, styles, comments and
form fields are never text.  Unclosed and stray tags are repaired as browsers
do for paragraphs, list items, table cells and the head.  A missing page has no text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cabmetrics.llm.labelled_pages import LABELLED_PAGES

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
SILENT = frozenset("script style noscript template textarea title select option button iframe object svg canvas audio video head datalist annotation annotation-xml".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    # Formulas are part of the sentence around them.
    "math semantics annotation annotation-xml mrow mi mn mo ms mtext mspace mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle mpadded".split()
)
#: An opening tag of the first kind closes an open element of the second, up to one of the third.
CLOSES = {
    **dict.fromkeys(
        "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split(),
        (frozenset(["p"]), frozenset("article aside body button div footer header main nav section td th li".split())),
    ),
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr", "td", "th"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
}
#: Comments, elements without markup of their own, declarations and tags.  What never ends reaches to the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe|template)\b[^>]*+(?:>|\Z).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"
    r"((?:[^>=]|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))|=)*+)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMING = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
NAME_WORD = re.compile(r"[a-zA-Z]{2,}")
#: Elements that hold others, and lists, which part from their parent less often; the rest nearly always go with it.
CONTAINERS = frozenset("article aside body center details div fieldset footer form header main menu nav section table".split())
LISTS = frozenset(["ol", "ul"])
#: Elements that may stand in a head, besides those whose content is skipped; anything else ends it.
IN_HEAD = frozenset("base link meta noframes".split())
#: Words of text from which an element counts as longer.
LENGTH_STEPS = (0, 3, 10, 25)


class Page:
    """The block elements of a page as a tree, and its blocks of text in order."""

    def __init__(self, source: str):
        self.parent, self.tags, self.names = [-1], ["body"], [()]
        self.text_chars, self.link_chars = [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self._read(source)

    def _read(self, source: str) -> None:
        # Open elements: tag, and the block element it belongs to.
        opened: list[tuple[str, int]] = [("body", 0)]
        text: list[str] = []
        silent = links = 0
        at = 0

        def end_block() -> None:
            if text:
                block = " ".join(html.unescape("".join(text)).split())
                if block:
                    self.blocks.append((opened[-1][1], block))
                text.clear()

        def close(n: int) -> None:
            """Close all but the first ``n`` open elements."""
            nonlocal silent, links
            for tag, _ in reversed(opened[n:]):
                if tag not in INLINE:
                    end_block()
                silent -= tag in SILENT
                links -= tag == "a"
                opened.pop()

        def end_head() -> None:
            if opened[-1][0] == "head":
                close(len(opened) - 1)

        for markup in MARKUP.finditer(source):
            if silent and source[at : markup.start()].strip(" \t\n\f\r"):
                end_head()
            if markup.start() > at and not silent:
                piece = source[at : markup.start()]
                text.append(piece)
                own = opened[-1][1]
                self.text_chars[own] += len(piece)
                if links:
                    self.link_chars[own] += len(piece)
            at = markup.end()
            tag = markup[3]
            if not tag:
                continue
            tag = tag.lower()
            if markup[2]:
                for n in range(len(opened) - 1, 0, -1):
                    if opened[n][0] == tag:
                        close(n)
                        break
                continue
            if tag not in IN_HEAD:
                end_head()
            if tag in ("html", "body"):
                continue
            if tag in CLOSES:
                closing, limits = CLOSES[tag]
                for n in range(len(opened) - 1, 0, -1):
                    if opened[n][0] in closing:
                        close(n)
                        break
                    if opened[n][0] in limits:
                        break
            if tag in VOID:
                if tag == "br":
                    text.append(" ")
                elif tag not in INLINE:
                    end_block()
                continue
            if tag in INLINE:
                own = opened[-1][1]
            else:
                end_block()
                own = len(self.tags)
                self.parent.append(opened[-1][1])
                self.tags.append(tag)
                self.names.append(_names(markup[4]) if markup[4] else ())
                self.text_chars.append(0)
                self.link_chars.append(0)
            opened.append((tag, own))
            silent += tag in SILENT
            links += tag == "a"
        if silent and source[at:].strip(" \t\n\f\r"):
            end_head()
        if at < len(source) and not silent:
            text.append(source[at:])
            self.text_chars[opened[-1][1]] += len(source) - at
        end_block()

    def features(self) -> list[tuple[str, ...]]:
        """What is seen of each element.  The items of a list are seen together, as the list's own text."""
        all_chars, all_links = self.text_chars[:], self.link_chars[:]
        for n, tag in enumerate(self.tags):
            if tag == "li" and self.tags[self.parent[n]] in LISTS:
                for sums in (all_chars, all_links):
                    sums[self.parent[n]] += sums[n]
                    sums[n] = 0
        out = []
        for tag, names, chars, links in zip(self.tags, self.names, all_chars, all_links):
            size = sum(chars > 6 * step for step in LENGTH_STEPS)
            out.append((f"<{tag}>", *names, f"length {size}", f"links {2 * links > chars}" if chars else "links none"))
        return out


def _names(attributes: str) -> tuple[str, ...]:
    words = {w.lower() for m in NAMING.finditer(attributes) for w in NAME_WORD.findall(m[1])}
    return tuple(sorted(words | {w[:-1] for w in words if w.endswith("s") and len(w) > 3}))


def kind(tag: str) -> int:
    """Which of the chances in ``inherits`` an element has."""
    return 1 if tag in CONTAINERS else 2 if tag in LISTS else 0


class ContentModel:
    """Log-odds of content for each feature, and how likely an element is content if its parent is not, or is.

    ``inherits`` holds these two chances for other elements, for containers and for lists.
    """

    def __init__(self, evidence: dict[str, float], inherits: tuple[tuple[float, float], ...], root: float = 0.4):
        self.evidence, self.inherits, self.root = evidence, inherits, root

    @classmethod
    def train(cls, labelled: tuple[str, ...] = LABELLED_PAGES) -> ContentModel:
        """Count features and parent-child pairs on labelled pages."""
        seen, kinds, pairs = (Counter(), Counter()), [0, 0], Counter()
        for source in labelled:
            filled = re.sub(r"\{(\d+)\}", lambda m: " ".join(["filler"] * int(m[1])), source)
            # The marks become names of their own, which no feature uses.
            marked = re.sub(r"<(\w+)([*-])", lambda m: f'<{m[1]} class="{"marked" if m[2] == "*" else "unmarked"}content"', filled)
            marked = re.sub(r"<(\w+)([^>]*)\*>", r'<\1 role="markedcontent"\2>', marked)
            page = Page(marked)
            labels = []
            for n, names in enumerate(page.names):
                inherited = labels[page.parent[n]] if n else 0
                labels.append(1 if "markedcontent" in names else 0 if "unmarkedcontent" in names else inherited)
            for n, found in list(enumerate(page.features()))[1:]:
                kinds[labels[n]] += 1
                seen[labels[n]].update(f for f in found if "markedcontent" not in f)
                pairs[kind(page.tags[n]), labels[page.parent[n]], labels[n]] += 1
        evidence = {
            f: math.log((seen[1][f] + 0.3) / (kinds[1] + 0.6)) - math.log((seen[0][f] + 0.3) / (kinds[0] + 0.6))
            for f in seen[0].keys() | seen[1].keys()
        }
        inherits = tuple(
            tuple((pairs[kind, p, 1] + 0.5) / (pairs[kind, p, 0] + pairs[kind, p, 1] + 1) for p in (0, 1))
            for kind in range(3)
        )
        return cls(evidence, inherits)

    def marginals(self, page: Page) -> list[float]:
        """The probability of each element being content, given the whole page."""
        n = len(page.tags)
        get = self.evidence.get
        own = [math.exp(max(-12.0, min(12.0, sum([get(f, 0.0) for f in found])))) for found in page.features()]
        own[0], parent = 1.0, page.parent
        chances = [self.inherits[kind(tag)] for tag in page.tags]
        # Upward: what an element's subtree says about its parent, as odds; children come after parents.
        below, up = own[:], [1.0] * n
        for i in range(n - 1, 0, -1):
            odds, (a, b) = below[i], chances[i]
            up[i] = (1 - b + b * odds) / (1 - a + a * odds)
            p = parent[i]
            below[p] = min(1e100, max(1e-100, below[p] * up[i]))
        # Downward: an element's belief is its subtree's word times what the rest of the page says.
        belief = [0.0] * n
        belief[0] = below[0] * self.root / (1 - self.root)
        for i in range(1, n):
            rest, (a, b) = belief[parent[i]] / up[i], chances[i]
            belief[i] = min(1e100, max(1e-100, below[i] * (a + b * rest) / (1 - a + (1 - b) * rest)))
        return [b / (1 + b) for b in belief]

    def main_text(self, source: str | None) -> str:
        if not source:
            return ""
        page = Page(source)
        content = self.marginals(page)
        return "\n\n".join(text for element, text in page.blocks if content[element] >= 0.5)


@lru_cache(maxsize=1)
def trained() -> ContentModel:
    return ContentModel.train()


def main_text(source: Column, model: ContentModel | None = None) -> Column:
    """The main text of a column of HTML pages."""
    model = model or trained()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([model.main_text(p) for p in pages], dtype="object")

    return extract(source)
