"""The leaf blocks of an HTML page: runs of text between block elements, with their ancestors."""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that begin and end blocks.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never shown as text of the page.
HIDDEN_TAGS = frozenset(
    "annotation annotation-xml head iframe noscript object script style svg template textarea title".split()
)
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag ends an open element of its group unless a container stands between them.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
         "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_INLINE_OR_LEAF = {"p", "li", "dt", "dd", "option", "td", "th", "tr", "h1", "h2", "h3", "h4", "h5", "h6"}
_CONTAINERS = BLOCK_TAGS - _INLINE_OR_LEAF | {"noscript", "object", "template"}
#: Words in class, id and role that tell what an element is for.
_PURPOSE = {
    "around": "nav|navigation|menu|menubar|footer|header|masthead|topbar|toolbar|breadcrumbs?|pagination|pager|logo|toc",
    "beside": "sidebar|aside|widget|related|recommended|recommendations|trending|complementary|more",
    "advert": "ads?|advert|advertisement|advertising|sponsor|sponsored|promo|promotion|banner",
    "notice": "cookies?|consent|notice|alert|popup|modal|overlay|gdpr|disclaimer|copyright|legal",
    "reader": "comments?|reply|replies|discussion|disqus|respond|feedback|reviews?",
    "action": "share|sharing|social|subscribe|subscription|newsletter|signup|login|search|form|follow|buttons?|tags",
    "text": "article|content|post|entry|story|text|body|main|blog|prose",
}
#: Words that may stand in a compound name with a purpose, as in "site-header" or "cookie-box".
_PLACE = (
    "site|page|main|top|bottom|left|right|upper|lower|primary|secondary|global|wrapper|wrap|container|block|box|area|"
    "section|list|inner|outer|bar|links|items?|row|col|column|[0-9]+"
)
_ANY_PURPOSE = "|".join(_PURPOSE.values())
#: A name counts as a whole: "tag-advertising" tells what a text is about, not what it is for.
_TELLING = re.compile(rf"(?:{_ANY_PURPOSE}|{_PLACE})(?:[_-]+(?:{_ANY_PURPOSE}|{_PLACE}))*")
_PURPOSES = [(name, re.compile(rf"(?<![a-z])(?:{words})(?![a-z])")) for name, words in _PURPOSE.items()]
_OWN_TAGS = frozenset("article main section nav header footer aside form button ul ol table figure blockquote pre".split())
_INLINE_TAGS = frozenset("a b em font i small span strong u".split())

#: The attribute that marks the main text in labelled pages; extraction never looks at it.
LABEL = "data-main"


class Ancestors(NamedTuple):
    """What the elements around a block tell of it; as small for a thousand elements as for one."""

    tags: frozenset[str] = frozenset()  # of those in _OWN_TAGS
    purposes: frozenset[str] = frozenset()
    nearest: str = "none"  # purpose
    leaf: str = "none"  # tag of the innermost element that isn't inline


class Block(NamedTuple):
    text: str
    link_chars: int
    ancestors: Ancestors
    is_main: bool  # only known in labelled pages


@functools.lru_cache(maxsize=20_000)
def _purposes(names: str) -> tuple[str, ...]:
    telling = " ".join(name for name in names.split() if _TELLING.fullmatch(name))
    return tuple(purpose for purpose, pattern in _PURPOSES if pattern.search(telling))


@functools.lru_cache(maxsize=20_000)
def _inside(around: Ancestors, tag: str, purposes: tuple[str, ...]) -> Ancestors:
    """The ancestors of what stands in an element, from those of the element."""
    return Ancestors(
        around.tags | {tag} if tag in _OWN_TAGS else around.tags,
        around.purposes.union(purposes),
        purposes[-1] if purposes else around.nearest,
        around.leaf if tag in _INLINE_TAGS else tag,
    )


@functools.lru_cache(maxsize=1000)
def _kinds(tag: str) -> tuple[str, ...]:
    return tag, *["any block"] * (tag in BLOCK_TAGS), *["any container"] * (tag in _CONTAINERS)


class _Parser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Ancestors, bool]] = []  # tag, ancestors of what stands inside, is_main
        # Where in ``open`` the elements of a tag or kind stand, so that no search grows with the depth.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.hidden = self.links = self.link_chars = 0
        self.parts: list[str] = []
        self.blocks: list[Block] = []

    def _around(self) -> tuple[Ancestors, bool]:
        return self.open[-1][1:] if self.open else (Ancestors(), False)

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.link_chars, *self._around()))
        self.parts, self.link_chars = [], 0

    def _last(self, kind: str) -> int:
        return self.places[kind][-1] if self.places[kind] else -1

    def _pop(self, to: int) -> None:
        while len(self.open) > to:
            tag = self.open.pop()[0]
            for kind in _kinds(tag):
                self.places[kind].pop()
            self.hidden -= tag in HIDDEN_TAGS
            self.links -= tag == "a"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
            ended = max(map(self._last, _ENDS.get(tag, {"p"})))
            if ended > self._last("any container"):
                self._pop(ended)
            if tag == "body":  # also ends a head that was left open
                self._pop(0)
        elif tag == "br":
            self.parts.append(" ")
        if tag in _VOID_TAGS:
            return
        named = dict(attrs)
        names = " ".join(named.get(k) or "" for k in ("class", "id", "role")).strip().lower()
        if tag in ("html", "body"):  # their classes describe the page's layout, not its text
            names = ""
        around, is_main = self._around()
        for kind in _kinds(tag):
            self.places[kind].append(len(self.open))
        self.open.append((tag, _inside(around, tag, _purposes(names)), is_main or LABEL in named))
        self.hidden += tag in HIDDEN_TAGS
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        at = self._last(tag)
        # Only an inline element's end tag is void while a block is open inside the element.
        if at >= 0 and (tag in BLOCK_TAGS or tag in HIDDEN_TAGS or at > self._last("any block")):
            self._pop(at)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data)


def leaf_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order; markup may be broken or cut off anywhere."""
    parser = _Parser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks
