"""Parse an HTML page into an element tree with a hash for each subtree, in linear time."""

from __future__ import annotations

import re
from html import unescape

from xxhash import xxh3_64_intdigest

# Element kinds inferred from markup. The FURNITURE kinds mark boilerplate.
ARTICLE, MAIN, HEADER, FURNITURE, NAMED_FURNITURE = range(1, 6)
# Separates blocks in a page's text fragments. NUL is not valid in HTML, so it cannot collide.
BREAK = "\0"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup hr main "
    "menu nav section summary table tbody td tfoot th thead tr".split()
)
# Tags the parser skips because they have no content of their own and do not help classify it.
_TRANSPARENT_TAGS = frozenset(
    "area b base big body code col em embed font head html i img input link mark meta param s "
    "source strike strong sub sup track tt u wbr".split()
)
_LANDMARK_TAGS = frozenset("article h1 main p".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_KIND_OF_TAG = {
    "article": ARTICLE,
    "main": MAIN,
    "header": HEADER,
    "form": NAMED_FURNITURE,
}
_KIND_OF_TAG |= dict.fromkeys(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template "
    "video".split(),
    FURNITURE,
)
_KIND_OF_ROLE = {"article": ARTICLE, "main": MAIN} | dict.fromkeys(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split(),
    FURNITURE,
)
# Words in class names and ids that indicate boilerplate around an article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disqus footer gdpr login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(iframe|noscript|script|style|textarea|title)(?=[\s>])[^>]*+(?<!/)
        .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?
    | ([^<]++|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as has-sidebar and tag-social describe an element's content, not its purpose.
_MODIFIER_CLASS = re.compile(
    r"^(?:category|has|is|no|tag)[-_]|(?:^|[-_])with(?:out)?[-_]"
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element spanning the text fragments from ``start`` up to, but excluding, ``stop``.

    ``look`` is a CSS-style selector of its tag and classes. ``holds`` is the set of landmark tags
    among its descendants.
    """

    __slots__ = (
        "children",
        "hash",
        "holds",
        "kind",
        "look",
        "parts",
        "start",
        "stop",
        "tag",
    )

    def __init__(self, tag: str, attributes: str, start: int) -> None:
        self.tag, self.start = tag, start
        self.kind, self.look = _KIND_OF_TAG.get(tag), tag
        self.children: list[Element] = []
        self.parts, self.holds = [tag], set()
        if attributes and _RELEVANT_ATTRIBUTE.search(attributes):
            self._read_attributes(attributes)

    def _read_attributes(self, attributes: str) -> None:
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        class_names = [
            name
            for name in attrs.get("class", "").split()
            if not _MODIFIER_CLASS.search(name)
        ]
        self.look = ".".join([self.tag, *class_names])
        words = _NAME_WORD.findall(" ".join(class_names))
        # Ignore heading ids and long ids, which are usually slugs generated from a title.
        id_words = _NAME_WORD.findall(attrs.get("id", ""))
        if len(id_words) <= 2 and self.tag not in HEADING_TAGS:
            words += id_words
        words = set(map(str.lower, words))
        if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
            self.kind = FURNITURE
        elif attrs.get("role") in _KIND_OF_ROLE:
            self.kind = _KIND_OF_ROLE[attrs["role"]]
        elif self.kind in (None, ARTICLE) and words & _BOILERPLATE_WORDS:
            self.kind = NAMED_FURNITURE
        elif self.kind is None and "header" in words and self.tag not in HEADING_TAGS:
            self.kind = HEADER


def parse(html: str) -> tuple[list[Element], list[str]]:
    """Return a page's elements in document order (root first) and its decoded text fragments.

    Any string is accepted. A subtree's hash covers its tags and text but not its attributes, which
    often vary between pages that share a template.
    """
    stack = [Element("", "", 0)]
    elements = stack[:]
    fragments = []
    open_counts = {}

    def close_element(tag: str) -> None:
        while True:
            element = stack.pop()
            open_counts[element.tag] = open_counts.get(element.tag, 1) - 1
            element.stop = len(fragments)
            element.hash = xxh3_64_intdigest(BREAK.join(element.parts).encode()) >> 1
            if stack:
                stack[-1].parts.append(str(element.hash))
                stack[-1].holds |= element.holds
                if element.tag in _LANDMARK_TAGS:
                    stack[-1].holds.add(element.tag)
            if element.tag == tag:
                return

    for _, is_end_tag, tag, attributes, text in _TOKEN.findall(html.replace(BREAK, "")):
        if text:
            if "&" in text:
                text = unescape(
                    _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            fragments.append(text)
            if not text.isspace():
                stack[-1].parts.append(text.strip())
            continue
        tag = tag.lower()
        if not tag or tag in _TRANSPARENT_TAGS:
            continue
        if is_end_tag:
            if open_counts.get(tag):
                close_element(tag)
        elif tag in BLOCK_TAGS:
            if open_counts.get("p"):
                close_element("p")
            while stack[-1].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                close_element(stack[-1].tag)
        elif tag == stack[-1].tag == "a":
            close_element(tag)
        if tag in BLOCK_TAGS or tag == "br":
            fragments.append(BREAK)
        if not (
            is_end_tag
            or tag in ("br", "hr")
            or (attributes.endswith("/") and tag != "a")
        ):
            elements.append(Element(tag, attributes, len(fragments)))
            stack[-1].children.append(elements[-1])
            stack.append(elements[-1])
            open_counts[tag] = open_counts.get(tag, 0) + 1
    close_element("")
    return elements, fragments
