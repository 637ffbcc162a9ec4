"""Tokenize HTML into a flat list of tags and text runs. Malformed markup is parsed leniently, in linear time."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

WORD = "word"
LINK_WORD = "link word"
INLINE_TAG = "inline tag"
FURNITURE = "furniture"

# Block-level elements, which start a new block of text, grouped into prose and layout tags.
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre ul".split()
)
LAYOUT_TAGS = frozenset(
    """address article aside body center details dialog div fieldset footer form head header html main menu nav
    section summary table tbody td tfoot th thead tr""".split()
)
_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS
_VOID_TAGS = frozenset("area br col embed hr img input source track wbr".split())
_INVISIBLE_TAGS = frozenset("base link meta".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Boilerplate is never part of an article. It is detected by tag, by role, or by a keyword in the class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe menu nav noscript select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe""".split()
)
# A class with one of these words describes the page or its topic, as in "content-with-sidebar" or "tag-cookies".
_MODIFIER_WORDS = frozenset("category enabled has no tag with".split())
# Boilerplate tags that sometimes wrap a whole page or are left unclosed.
_WRAPPER_TAGS = frozenset("form header nav".split())

_TOKEN_PATTERN = re.compile(
    r"""([^<]++)
    | <!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(script|style|textarea|title)(?:\s[^>]*+)?(?<!/)>.*?(?:</\2\s*+>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | (<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Token(NamedTuple):
    """A run of ``count`` words, or a single tag. ``text`` is None for tags that mark a block boundary."""

    feature: str
    count: int
    text: str | None


@dataclass
class _Element:
    name: str
    furniture: str | None
    in_link: bool
    # 2 for an article, 1 for the page's main content, otherwise 0.
    rank: int = 0
    tokens: range = range(0)
    n_words: int = 0


@dataclass
class Page:
    """A tokenized page. Scripts, styles, comments and metadata are skipped; a boilerplate element yields one token."""

    tokens: list[Token] = field(default_factory=list)
    _open: list[_Element] = field(default_factory=lambda: [_Element("", None, False)])
    _n_open: Counter[str] = field(default_factory=Counter)
    _marked: list[_Element] = field(default_factory=list)
    _n_words: int = 0

    @classmethod
    def read(cls, html: str) -> "Page":
        page = cls()
        for text, _, slash, name, attributes, bracket in _TOKEN_PATTERN.findall(html):
            if slash:
                page._end(name.lower())
            elif name and name.lower() not in _INVISIBLE_TAGS:
                page._start(name.lower(), attributes)
            elif (text or bracket) and not page._open[-1].furniture:
                page._text(unescape(text or bracket))
        while len(page._open) > 1:
            page._pop()
        return page

    def declared_article(self) -> range | None:
        """Return the token range of the article with the most words, falling back to the main element, if any."""
        best = max(
            self._marked,
            key=lambda element: (element.n_words > 0, element.rank, element.n_words),
            default=None,
        )
        return best and best.tokens

    def _text(self, text: str) -> None:
        n_words = len(text.split())
        self._n_words += n_words
        self.tokens.append(
            Token(LINK_WORD if self._open[-1].in_link else WORD, n_words, text)
        )

    def _start(self, name: str, attributes: str) -> None:
        if self._n_open["p"] and name in _BLOCK_TAGS:
            self._end("p")
        if name in _IMPLICITLY_CLOSED_TAGS and self._open[-1].name == name:
            self._end(name)
        parent = self._open[-1]
        is_boilerplate, rank = _classify_element(name, attributes)
        overrides_boilerplate = (
            rank == 1 or rank == 2 and parent.furniture in _WRAPPER_TAGS
        )
        boilerplate_tag = (
            name
            if is_boilerplate
            else None if overrides_boilerplate else parent.furniture
        )
        if not boilerplate_tag or not parent.furniture:
            self._tag(name, is_boilerplate)
        if name not in _VOID_TAGS and not (
            attributes.endswith("/") and name not in _BLOCK_TAGS
        ):
            token_range = range(len(self.tokens), len(self.tokens))
            in_link = parent.in_link or name == "a"
            self._open.append(
                _Element(
                    name,
                    boilerplate_tag,
                    in_link,
                    0 if boilerplate_tag else rank,
                    token_range,
                    -self._n_words,
                )
            )
            self._n_open[name] += 1

    def _end(self, name: str) -> None:
        closed = self._open[-1]
        if self._n_open[name]:
            while (closed := self._pop()).name != name:
                pass
        if not closed.furniture:
            self._tag(name, False)

    def _pop(self) -> _Element:
        element = self._open.pop()
        self._n_open[element.name] -= 1
        if element.rank:
            element.tokens = range(element.tokens.start, len(self.tokens))
            element.n_words += self._n_words
            self._marked.append(element)
        return element

    def _tag(self, name: str, is_boilerplate: bool) -> None:
        is_block = name in _BLOCK_TAGS
        feature = FURNITURE if is_boilerplate else name if is_block else INLINE_TAG
        self.tokens.append(
            Token(feature, 1, None if is_block else " " if name == "br" else "")
        )


def _classify_element(name: str, attributes: str) -> tuple[bool, int]:
    """Return whether an element is boilerplate, and its rank as an article container."""
    rank = 2 if name == "article" else 1 if name == "main" else 0
    if not attributes or name in ("html", "body"):
        return name in _BOILERPLATE_TAGS, rank
    attrs = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    if role == "article" or attrs.get("itemprop") == "articleBody":
        rank = 2
    labels = (
        _NAME_PART_PATTERN.findall(label)
        for label in f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    )
    keywords = {
        part.lower()
        for parts in labels
        if _MODIFIER_WORDS.isdisjoint(parts)
        for part in parts
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not keywords.isdisjoint(_BOILERPLATE_NAMES)
    )
    if name == "main" or role == "main":
        return is_hidden, rank or 1
    return is_boilerplate or is_hidden, rank
