"""A minimal, lenient HTML parser for selecting elements by tag and class.

Comments, scripts and styles are skipped. Unmatched end tags are ignored, unclosed elements end
with their parent, and a tag truncated by the end of the page is dropped.
"""

import re
from bisect import bisect_left, bisect_right
from html import escape, unescape
from html.entities import html5
from operator import attrgetter
from typing import NamedTuple

# The elements that HTML defines as having no content and no end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | script(?=[\s/>]).*?(?:</script(?=[\s/>])[^>]*>|\Z)
           | style(?=[\s/>]).*?(?:</style(?=[\s/>])[^>]*>|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+) >
           | /?[a-z].*
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING = re.compile(r"""(?:\A|["']|\s[^\s=]*)/\Z""")
_ENTITY = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([a-zA-Z][a-zA-Z0-9]*[;=]?))")


class Selector(NamedTuple):
    """Matches elements by tag, required classes and parent class."""

    tag: str | None = None
    classes: tuple[str, ...] = ()
    parent_class: str | None = None


class Element:
    """An HTML element. ``start`` and ``end`` are indices into the page's sequence of tags."""

    __slots__ = ("tag", "attributes", "classes", "parent", "start", "end")

    def __init__(self, tag, attributes, classes, parent, start, end):
        self.tag = tag
        self.attributes = attributes
        self.classes = classes
        self.parent = parent
        self.start = start
        self.end = end

    def get(self, name: str) -> str | None:
        """Return an attribute's decoded value. As in browsers, ``&copy=1`` in a URL is kept as is."""
        value = self.attributes.get(name)
        return (
            _ENTITY.sub(_decode_whole_entity, value)
            if value and "&" in value
            else value
        )


def _decode(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        return text


def _decode_whole_entity(match: re.Match) -> str:
    return _decode(match[0]) if match[1] is None or match[1] in html5 else match[0]


def _read_attributes(attr_text: str) -> tuple[dict[str, str], frozenset[str], bool]:
    attributes = {
        name.lower(): a or b or c
        for name, a, b, c in reversed(_ATTRIBUTE.findall(attr_text))
    }
    self_closing = (
        attr_text.endswith("/") and _SELF_CLOSING.search(attr_text) is not None
    )
    return (
        attributes,
        frozenset(_decode(attributes.get("class", "")).split()),
        self_closing,
    )


class Page:
    """A parsed HTML page: its elements in document order and the text between their tags."""

    def __init__(self, html: str):
        parts = _TAG.split(html)
        self._texts = parts[0::3]
        self._elements: list[Element] = []
        page_end = len(self._texts) - 1
        current = Element(None, {}, frozenset(), None, -1, page_end)
        open_tags: dict[str, int] = {}
        attr_cache: dict[str, tuple] = {}
        for position, (tag, attr_text) in enumerate(zip(parts[1::3], parts[2::3])):
            if tag is None:
                continue
            tag = tag.lower()
            if tag[0] != "/":
                if attr_text not in attr_cache:
                    attr_cache[attr_text] = _read_attributes(attr_text)
                attributes, classes, self_closing = attr_cache[attr_text]
                element = Element(tag, attributes, classes, current, position, page_end)
                self._elements.append(element)
                if self_closing or tag in VOID_TAGS:
                    element.end = position
                else:
                    current = element
                    open_tags[tag] = open_tags.get(tag, 0) + 1
            elif open_tags.get(tag := tag[1:]):
                closed_tag = None
                while closed_tag != tag:
                    closed_tag, current.end = current.tag, position
                    open_tags[closed_tag] -= 1
                    current = current.parent

    def select(self, selector: Selector) -> list[Element]:
        """Return the matching elements in document order."""
        tag = selector.tag
        classes = set(selector.classes)
        parent_class = selector.parent_class
        return [
            element
            for element in self._elements
            if classes <= element.classes
            and (tag is None or element.tag == tag)
            and (parent_class is None or parent_class in element.parent.classes)
        ]

    def text(self, element: Element) -> str:
        """Return the element's text content, with entities decoded and whitespace unchanged."""
        fragments = self._texts[element.start + 1 : element.end + 1]
        text = "".join(fragments)
        return "".join(map(_decode, fragments)) if "&" in text else text

    def markup(self, element: Element) -> str:
        """Serialize the element to HTML, closing every tag and escaping only ``& < >`` in text."""
        fragments = [
            escape(_decode(t), False)
            for t in self._texts[element.start : element.end + 1]
        ]
        fragments[0] = ""
        descendants = filter_descendants(self._elements, element)
        for node in (*reversed(descendants), element):
            if node.end > node.start:
                fragments[node.end - element.start] += f"</{node.tag}>"
        for node in (element, *descendants):
            attributes = (
                f' {name}="{escape(node.get(name))}"'
                for name in reversed(node.attributes)
            )
            tag_suffix = ">" if node.end > node.start else "/>"
            fragments[
                node.start - element.start
            ] += f"<{node.tag}{''.join(attributes)}{tag_suffix}"
        return "".join(fragments)


def filter_descendants(elements: list[Element], ancestor: Element) -> list[Element]:
    """Return the descendants of ``ancestor`` in ``elements``, which must be in document order."""
    get_start = attrgetter("start")
    first = bisect_right(elements, ancestor.start, key=get_start)
    return elements[first : bisect_left(elements, ancestor.end, first, key=get_start)]
