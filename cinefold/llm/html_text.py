"""Extract all visible text from HTML pages, laid out as in a text browser.

Paragraphs and headings are separated by a blank line, other blocks by a line break. List items get a dash or a number
and a hanging indent, preformatted text keeps its spacing, and table cells are aligned in columns. Pages are
processed independently, so no shuffle is needed.

Null and empty pages produce empty text and a null title. Malformed markup is parsed as in browsers and never raises.
Pages are rendered in full, regardless of length or depth. Duplicate rows and null ids get no special handling.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    TABLE_SECTION_TAGS,
    SPACED_BLOCK_TAGS,
    Element,
    parse,
)

COLUMN_GAP = 2
# A cell wider than this is written in full but does not widen its column, to avoid excessive padding.
MAX_ALIGNED_WIDTH = 60
MAX_COLUMN_SPAN = 64

_COLLAPSIBLE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


class _TextBox:
    """A layout box that renders content as lines of text. Each page, list item, blockquote and cell has its own."""

    def __init__(self, preformatted: bool = False, in_list: bool = False):
        self._preformatted = preformatted
        self._in_list = in_list
        self._lines, self._inline = [], []
        self._wants_gap = False
        self._item_number = None

    def lines_of(self, element: Element) -> list[str]:
        """Render the element's content as lines, without leading or trailing blank lines."""
        self._flow(element.children)
        self._end_line()
        nonblank_indices = [index for index, line in enumerate(self._lines) if line]
        return (
            self._lines[nonblank_indices[0] : nonblank_indices[-1] + 1]
            if nonblank_indices
            else []
        )

    def _flow(self, nodes: list) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._inline.append(node)
            elif node.name == "br":
                self._end_line(even_if_empty=True)
            elif node.name in BLOCK_TAGS:
                needs_blank_line = node.name in SPACED_BLOCK_TAGS and not (
                    self._in_list and node.name in LIST_TAGS
                )
                self._end_line()
                self._wants_gap |= needs_blank_line
                self._block(node)
                self._end_line()
                self._wants_gap |= needs_blank_line
            else:
                self._flow(node.children)

    def _block(self, element: Element) -> None:
        if element.name in LIST_TAGS:
            outer_number, self._item_number = self._item_number, (
                _get_int_attribute(element, "start", 1)
                if element.name == "ol"
                else None
            )
            self._flow(element.children)
            self._item_number = outer_number
        elif element.name == "li":
            self._add(
                _TextBox(self._preformatted, in_list=True).lines_of(element),
                self._next_marker(element),
            )
        elif element.name in ("blockquote", "dd"):
            self._add(_TextBox(self._preformatted).lines_of(element), "  ")
        elif element.name in ("pre", "textarea", "xmp"):
            self._add(_TextBox(preformatted=True).lines_of(element))
        elif element.name == "table":
            rows = list(self._rows(element))
            self._end_line()
            self._add(list(_format_table(rows)))
        else:
            self._flow(element.children)

    def _next_marker(self, item: Element) -> str:
        if self._item_number is None:
            return "- "
        self._item_number = _get_int_attribute(item, "value", self._item_number) + 1
        return f"{self._item_number - 1}. "

    def _rows(self, element: Element) -> Iterator[list[Element]]:
        """Yield the cells of each row. Captions and content outside any cell are rendered before the table."""
        cells = []
        for node in element.children:
            name = None if isinstance(node, str) else node.name
            if name in CELL_TAGS:
                cells.append(node)
            elif name == "tr" or name in TABLE_SECTION_TAGS:
                yield from self._rows(node)
            else:
                self._flow([node])
        if cells:
            yield cells

    def _end_line(self, even_if_empty: bool = False) -> None:
        if not (self._inline or even_if_empty):
            return
        text, self._inline = "".join(self._inline), []
        text = text if self._preformatted else _COLLAPSIBLE.sub(" ", text).strip(" ")
        if text.strip() or even_if_empty:
            self._add([line.rstrip() for line in text.replace("\xa0", " ").split("\n")])

    def _add(self, lines: list[str], marker: str = "") -> None:
        if not lines:
            return
        if self._wants_gap and self._lines and self._lines[-1]:
            self._lines.append("")
        self._wants_gap = False
        self._lines += [
            marker + lines[0],
            *(line and " " * len(marker) + line for line in lines[1:]),
        ]


def _format_table(rows: list[list[Element]]) -> Iterator[str]:
    """Yield the lines of a table with left-aligned columns."""
    table_lines = []
    next_free_row = defaultdict(int)
    widths_by_end = defaultdict(list)
    for row_index, row in enumerate(rows):
        column, lines = 0, defaultdict(list)
        for cell in row:
            while next_free_row[column] > row_index:
                column += 1
            end = column + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
            )
            next_free_row.update(
                dict.fromkeys(
                    range(column, end),
                    row_index + _get_int_attribute(cell, "rowspan", 1),
                )
            )
            for line_index, text in enumerate(filter(None, _TextBox().lines_of(cell))):
                lines[line_index].append((column, text))
                widths_by_end[end].append(
                    (
                        column,
                        len(text) + COLUMN_GAP if len(text) <= MAX_ALIGNED_WIDTH else 0,
                    )
                )
            column = end
        table_lines += lines.values()
    offsets = [0]
    for end in range(1, max(widths_by_end, default=0) + 1):
        offsets.append(
            max(
                [
                    offsets[-1],
                    *(offsets[column] + width for column, width in widths_by_end[end]),
                ]
            )
        )
    for parts in table_lines:
        line = ""
        for column, text in parts:
            line += (
                " " * max(offsets[column] - len(line), COLUMN_GAP if line else 0) + text
            )
        yield line


def render(html: str | None) -> tuple[str | None, str]:
    """Return the title and visible text of a page."""
    title, body = parse(html or "")
    return title, "\n".join(_TextBox().lines_of(body))


def render_html_column(html: Column | str) -> Column:
    """Return a struct column with each page's ``title`` and ``text``."""

    def render_batch(pages: pa.Array) -> pa.Array:
        result_type = pa.struct({"title": pa.string(), "text": pa.string()})
        return pa.array([render(page.as_py()) for page in pages], result_type)

    return F.arrow_udf(render_batch, "struct<title: string, text: string>")(html)


def extract_text(
    pages: DataFrame, id_column: str = "page_id", html_column: str = "html"
) -> DataFrame:
    """Return each page's id, ``title`` and ``text``. Only the id and HTML columns are read."""
    rendered = pages.select(
        F.col(id_column).alias("id"),
        render_html_column(F.col(html_column).cast("string")).alias("page"),
    )
    return rendered.select(F.col("id").alias(id_column), "page.*")
