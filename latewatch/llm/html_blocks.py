"""Split an HTML page into text blocks, each with its link density and element context.

Tags are parsed in a single linear pass that tolerates malformed markup: unclosed elements are closed with their
parent, and unmatched end tags are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html import unescape

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*["'\s]/>) .*? (?:</(?P=raw)\s*>|\Z)
           | (?P<closes>/?) (?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+) >?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names that describe a state or topic, such as "has-sidebar", rather than the element's role.
_NON_ROLE_CLASS = re.compile(r"(?<!\S)(?:has|is|no|with|tag|category)[-_]\S+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tag names, grouped by layout behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    "address article aside body center details dialog div fieldset footer form header hr html legend main menu nav "
    "section summary table td th tr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Tags and class, id or role keywords that identify an element as boilerplate or content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu select svg template".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus "
    "foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe "
    "teaser toolbar topbar widget".split()
)
_HEADER_NAMES = frozenset("banner header masthead".split())
_CONTENT_NAMES = frozenset("content main".split())
_ARTICLE_NAMES = frozenset("article entry post story".split())

UNMARKED, CONTENT, ARTICLE = range(3)


@dataclass(frozen=True, slots=True)
class ElementContext:
    """Parser state inside an element. ``article`` and ``container`` are the nearest article and paragraph container ids."""

    mark: int = UNMARKED
    container: int = 0
    article: int = 0
    is_boilerplate: bool = False
    in_form: bool = False
    in_main: bool = False
    in_heading: bool = False
    in_title: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """A block of text. ``shared_depth`` is the number of ancestors it shares with the previous block."""

    text: str
    link_share: float
    place: ElementContext
    shared_depth: int


@dataclass(frozen=True, slots=True)
class Page:
    """A page's ``blocks`` in document order, and the ancestor ids of the last title classified as boilerplate."""

    blocks: list[Block]
    around_lost_title: frozenset[int]


def split_page(html: str, wrapper_ids: frozenset[int] = frozenset()) -> Page:
    """Split a page into blocks, decoding character references and collapsing whitespace.

    A single ``<br>`` counts as whitespace, and two in a row end a block. Elements in ``wrapper_ids`` are treated as
    layout wrappers, even if they are forms or have a boilerplate name such as "sidebar".
    """
    elements = _OpenElements(wrapper_ids)
    blocks = list(_iter_blocks(html, elements))
    return Page(blocks, frozenset(elements.around_lost_title()))


def _iter_blocks(html: str, elements: _OpenElements) -> Iterator[Block]:
    buffer = _BlockBuffer()
    position = 0
    after_break = False
    for markup in _MARKUP.finditer(html):
        if raw_text := html[position : markup.start()]:
            buffer.add(raw_text, elements)
            after_break &= raw_text.isspace()
        position = markup.end()
        if not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        if tag in _BLOCK_TAGS or (tag == "br" and after_break):
            yield from buffer.finish()
        elif tag == "br":
            buffer.add(" ", elements)
        after_break = tag == "br"
        if markup["closes"]:
            elements.close(tag)
        elif tag not in _VOID_TAGS and not markup[0].endswith(
            ('"/>', " />", f"{tag}/>")
        ):
            elements.open(tag, markup["attributes"], position)
    buffer.add(html[position:], elements)
    yield from buffer.finish()


class _OpenElements:
    """Stack of open elements at the current parser position, innermost last."""

    def __init__(self, wrapper_ids: frozenset[int]):
        self._wrappers = wrapper_ids
        self._stack: list[tuple[str, int, ElementContext, bool]] = [
            ("", 0, ElementContext(), False)
        ]
        self._parents: dict[int, int] = {}
        self._n_open = Counter()
        self._fewest = self._lost_title = 0

    @property
    def innermost(self) -> tuple[ElementContext, bool]:
        """The current element's context, and whether it is inside a link."""
        return self._stack[-1][2:]

    def open(self, tag: str, attributes: str, element_id: int) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1][0] == tag:
            self.close(tag)
        context, in_link = self.innermost
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        if tag == "h1" and (context.is_boilerplate or context.in_form):
            self._lost_title = element_id
        child_context = _derive_child_context(
            context, tag, attributes, element_id, element_id in self._wrappers
        )
        self._parents[element_id] = self._stack[-1][1]
        self._stack.append((tag, element_id, child_context, in_link))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        n_remaining = self._n_open[tag] - 1
        while self._n_open[tag] > n_remaining >= 0:
            self._n_open[self._stack.pop()[0]] -= 1
        self._fewest = min(self._fewest, len(self._stack))

    def stayed_open(self) -> int:
        """Return the minimum stack depth since the previous call, and reset it to the current depth."""
        min_depth, self._fewest = self._fewest, len(self._stack)
        return min_depth

    def around_lost_title(self) -> Iterator[int]:
        element_id = self._lost_title
        while element_id := self._parents.get(element_id):
            yield element_id


class _BlockBuffer:
    """Accumulates the current block's text. For boilerplate, the context is recorded and the text is discarded."""

    def __init__(self):
        self._parts = []
        self._n_linked = 0
        self._place = None
        self._shared_depth = 0

    def add(self, raw_text: str, elements: _OpenElements) -> None:
        context, in_link = elements.innermost
        if not raw_text or raw_text.isspace():
            self._parts.append(raw_text)
            return
        min_depth = elements.stayed_open()
        self._shared_depth = self._shared_depth if self._place else min_depth
        if context.is_boilerplate or context.in_form:
            self._place = self._place or context
        else:
            self._parts.append(unescape(raw_text))
            self._n_linked += len("".join(self._parts[-1].split())) if in_link else 0
            self._place = context

    def finish(self) -> Iterator[Block]:
        if self._place:
            words = "".join(self._parts).split()
            if words or self._place.is_boilerplate or self._place.in_form:
                text = " ".join(words)
                yield Block(
                    text,
                    self._n_linked / (len(text) - len(words) + 1),
                    self._place,
                    self._shared_depth,
                )
        self._parts, self._n_linked, self._place = [], 0, None


def _derive_child_context(
    parent: ElementContext, tag: str, attributes: str, element_id: int, is_wrapper: bool
) -> ElementContext:
    if tag in ("html", "body") or (parent.is_boilerplate and tag != "main"):
        return parent
    attr_values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    name_tokens = set()
    if attr_values:
        raw_names = " ".join(
            attr_values.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        name_tokens = {
            part.lower()
            for part in _NAME_PART.findall(_NON_ROLE_CLASS.sub("", raw_names))
        }
    is_hidden = (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or _INVISIBLE.search(attr_values.get("style", ""))
    )
    # The header of an article or of the page's main element contains its title.
    is_content_header = (
        parent.mark == ARTICLE or parent.in_main or name_tokens & _ARTICLE_NAMES
    )
    is_page_header = (
        tag == "header" or name_tokens & _HEADER_NAMES
    ) and not is_content_header
    is_likely_boilerplate = (
        tag == "nav" or name_tokens & _BOILERPLATE_NAMES
    ) and not is_wrapper
    if tag == "main" and not is_hidden:
        return ElementContext(
            max(parent.mark, CONTENT), element_id, parent.article, in_main=True
        )
    if is_hidden or is_page_header or tag in _BOILERPLATE_TAGS or is_likely_boilerplate:
        return replace(parent, is_boilerplate=True)
    if tag == "article":
        # Reset the context, since some sites wrap the whole page in a form.
        return ElementContext(ARTICLE, element_id, element_id)
    if tag in _HEADING_TAGS:
        return replace(parent, in_heading=True, in_title=tag == "h1")
    if tag in _PARAGRAPH_TAGS or tag not in _BLOCK_TAGS:
        return parent
    mark = (
        ARTICLE
        if name_tokens & _ARTICLE_NAMES
        else CONTENT if name_tokens & _CONTENT_NAMES else UNMARKED
    )
    in_form = parent.in_form or (tag == "form" and not is_wrapper)
    return replace(
        parent, mark=max(parent.mark, mark), container=element_id, in_form=in_form
    )
