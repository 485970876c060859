"""Parse an HTML page into a tree of its visible content, inferring end tags that the HTML standard makes optional."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
LIST_TAGS = ("ul", "ol", "menu", "dir")
TABLE_SECTION_TAGS = ("thead", "tbody", "tfoot")
CELL_TAGS = ("td", "th")
TABLE_PART_TAGS = frozenset((*TABLE_SECTION_TAGS, *CELL_TAGS, "tr", "caption"))
SPACED_BLOCK_TAGS = frozenset(
    (*HEADING_TAGS, *LIST_TAGS, *"blockquote dl figure hr p pre table xmp".split())
)
BLOCK_TAGS = (
    SPACED_BLOCK_TAGS
    | TABLE_PART_TAGS
    | set(
        """address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li
    main nav option section summary textarea""".split()
    )
)

# For each start tag: the elements it implicitly closes, and the scope boundaries that stop the search.
SCOPE_TAGS = (*CELL_TAGS, "table", "caption", "button", "object", "template")
IMPLIED_END_TAGS = {
    "li": (("li",), (*LIST_TAGS, *SCOPE_TAGS)),
    "option": (("option",), ("select",)),
    "optgroup": (("optgroup", "option"), ("select",)),
    "tr": (("tr", "caption"), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl", *SCOPE_TAGS))),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), ("ruby",))),
    **dict.fromkeys(CELL_TAGS, ((*CELL_TAGS, "caption"), ("table",))),
    **dict.fromkeys(
        TABLE_SECTION_TAGS, ((*TABLE_SECTION_TAGS, "tr", "caption"), ("table",))
    ),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, SCOPE_TAGS)),
}
ANY_BLOCK = "*"

# As in browsers, elements nested deeper than this become siblings. No text is lost.
MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}[\s/>]", re.IGNORECASE | re.ASCII)
    for name in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_DECLARATION = re.compile(r"(?<![\w-])(display|visibility)\s*+:\s*+([a-z-]+)")
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An HTML element whose children are elements and text nodes."""

    name: str
    attributes: dict[str, str]
    children: list


class _OpenElement(NamedTuple):
    element: Element
    displayed: bool
    visible: bool


def _decode_entities(text: str) -> str:
    """Decode character references. Overlong numeric references are truncated to values that are still invalid."""
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``("start", name, attributes)``, ``("end", name, "")`` or ``("text", enclosing raw-text tag, text)``."""
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield "text", "", _decode_entities(html[position : markup.start()])
        position = markup.end()
        if name := (markup[2] or "").lower():
            yield "end" if markup[1] else "start", name, markup[3]
            if name in RAW_TEXT_TAGS and not markup[1]:
                end_tag = _RAW_TEXT_END[name].search(html, position)
                raw_text = html[position : end_tag.start() if end_tag else None]
                position += len(raw_text)
                yield "text", name, (
                    _decode_entities(raw_text)
                    if name in ("title", "textarea")
                    else raw_text
                )
    yield "text", "", _decode_entities(html[position:])


def _parse_style_rules(stylesheets: Iterable[str]) -> dict[str, dict[str, str]]:
    """Parse the unconditional ``display`` and ``visibility`` declarations for each selector, skipping at-rules."""
    rules = defaultdict(dict)
    for css in stylesheets:
        depth, selectors = 0, ""
        for text, brace in re.findall(
            r"([^{}]*+)([{}]|\Z)", re.sub(r"(?s)/\*.*?(?:\*/|\Z)", "", css.lower())
        ):
            if brace == "{" and depth == 0:
                selectors = text.rpartition(";")[2]
            elif (
                brace == "}"
                and depth == 1
                and (declarations := dict(_DECLARATION.findall(text)))
            ):
                for selector in selectors.split(","):
                    rules[selector.strip()].update(declarations)
            depth = depth + 1 if brace == "{" else max(0, depth - 1)
    return rules


class _TreeBuilder:
    """Builds the tree using a stack of open elements. Depths are indexed by tag name to avoid scanning the stack."""

    def __init__(self, rules: dict[str, dict[str, str]]):
        self._rules = rules
        self._depths = defaultdict(list)
        self.stack = [_OpenElement(Element("body", {}, []), True, True)]

    def start(self, name: str, raw_attributes: str = "") -> None:
        """Open an element, first closing any open elements that cannot contain it."""
        if name in BLOCK_TAGS:
            self._close(("p",), SCOPE_TAGS)
        if name in IMPLIED_END_TAGS:
            while self._close(*IMPLIED_END_TAGS[name]):
                continue
        if name in CELL_TAGS and self._innermost(("tr",)) < self._innermost(("table",)):
            self.start("tr")
        pairs = (
            reversed(_ATTRIBUTE.findall(raw_attributes.lower()))
            if raw_attributes
            else ()
        )
        element = Element(name, {key: "".join(value) for key, *value in pairs}, [])
        parent = self.stack[-1]
        style = self._style(element, parent.element)
        displayed = parent.displayed and style.get("display") != "none"
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), parent.visible
        )
        if displayed:
            self.stack[min(len(self.stack), MAX_DEPTH) - 1].element.children.append(
                element
            )
        if name not in VOID_TAGS and not (
            raw_attributes.endswith("/") and (name == "svg" or self._depths["svg"])
        ):
            for key in (name, ANY_BLOCK) if name in BLOCK_TAGS else (name,):
                self._depths[key].append(len(self.stack))
            self.stack.append(_OpenElement(element, displayed, visible))

    def end(self, name: str) -> None:
        """Close the matching element if it is in scope. An unmatched ``</br>`` or ``</p>`` creates an empty element."""
        if name in TABLE_PART_TAGS or name in ("table", "template"):
            self._close((name,), ("table",) if name in TABLE_PART_TAGS else ())
        elif (
            name in BLOCK_TAGS
            or name in HIDDEN_TAGS
            or name in ("select", "button", "object")
        ):
            if (
                not self._close(
                    HEADING_TAGS if name in HEADING_TAGS else (name,), SCOPE_TAGS
                )
                and name == "p"
            ):
                self.start(name)
                self.end(name)
        elif name == "br":
            self.start(name)
        else:
            self._close((name,), (ANY_BLOCK,))

    def text(self, text: str) -> None:
        """Append text to the current element if its content is visible."""
        element, displayed, visible = self.stack[-1]
        if displayed and visible and not _is_collapsed(element):
            element.children.append(text)

    def is_within(self, *names: str) -> bool:
        """Return whether an element with any of these tag names is open."""
        return self._innermost(names) > 0

    def _style(self, element: Element, parent: Element) -> dict[str, str]:
        """Apply browser defaults, then simple selectors by increasing specificity, then the ``style`` attribute."""
        name, attributes, _ = element
        is_closed = (name == "dialog" and "open" not in attributes) or (
            name != "summary" and _is_collapsed(parent)
        )
        if name in HIDDEN_TAGS or is_closed:
            return {"display": "none"}
        style = {"display": "none"} if "hidden" in attributes else {}
        if self._rules:
            classes, id_selector = [
                f".{cls}" for cls in attributes.get("class", "").split()
            ], f"#{attributes.get('id', '')}"
            for selector in (
                name,
                *classes,
                *(name + cls for cls in classes),
                id_selector,
                name + id_selector,
            ):
                style.update(self._rules.get(selector, ()))
        if "style" in attributes:
            style.update(_DECLARATION.findall(attributes["style"]))
        return style

    def _innermost(self, names: Iterable[str]) -> int:
        return max(
            [depths[-1] for name in names if (depths := self._depths.get(name))],
            default=0,
        )

    def _close(self, names: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self._innermost(names)
        if not depth or depth < self._innermost(scope_tags):
            return False
        while len(self.stack) > depth:
            name = self.stack.pop().element.name
            for key in (name, ANY_BLOCK) if name in BLOCK_TAGS else (name,):
                self._depths[key].pop()
        return True


def _is_collapsed(element: Element) -> bool:
    return element.name == "details" and "open" not in element.attributes


def parse(html: str) -> tuple[str | None, Element]:
    """Return the page's title, if any, and its body with hidden content removed."""
    tokens = list(
        _tokenize(html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", ""))
    )
    builder = _TreeBuilder(
        _parse_style_rules(
            text for kind, name, text in tokens if name == "style" and kind == "text"
        )
    )
    title = None
    for kind, name, content in tokens:
        if kind == "text":
            builder.text(content)
            if (
                name == "title"
                and title is None
                and not builder.is_within("svg", "template")
            ):
                title = content
        elif name in ("html", "head", "body"):
            continue
        elif kind == "start":
            builder.start(name, content)
        else:
            builder.end(name)
    return title and " ".join(title.split()), builder.stack[0].element
