"""Parse HTML and XML inside Spark tasks.

Spark's built-in XML functions reject ordinary HTML and accept some malformed XML, so response bodies are parsed with
the standard library instead, in Arrow batches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

PARSE_PARTITIONS_SETTING = "spark.joblens.parse.partitions"

# HTML elements that never have content, and those whose content is not text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CODE_TAGS = frozenset(("script", "style"))


def repartition_pages(pages: DataFrame) -> DataFrame:
    """Repartition HTML pages evenly into `PARSE_PARTITIONS_SETTING` partitions (default: the shuffle partition count).

    Scans are split by compressed size and row group, so pages of one kind can be skewed across tasks. Parsing a page
    takes about 100 times as long as shuffling it, so repartitioning is worthwhile at any data size.
    """
    conf = pages.sparkSession.conf
    return pages.repartition(
        int(
            conf.get(PARSE_PARTITIONS_SETTING, conf.get("spark.sql.shuffle.partitions"))
        )
    )


def parse_bodies(
    body: Column, parser: Callable[[str], Any], return_type: pa.DataType
) -> Column:
    """Apply ``parser`` to each body in an Arrow UDF. Return null for bodies that are null or fail to parse."""

    def try_parse(text: str | None) -> Any:
        try:
            return None if text is None else parser(text)
        except (SyntaxError, ValueError):
            return None

    @arrow_udf(from_arrow_type(return_type))
    def read_markup(bodies: pa.Array) -> pa.Array:
        return pa.array([try_parse(text) for text in bodies.to_pylist()], return_type)

    return read_markup(body)


def text_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


class Element:
    """An HTML element. Its descendants and text nodes are stored as index ranges into the page's two flat lists."""

    def __init__(
        self,
        page: _PageParser,
        tag: str,
        attributes: dict[str, str],
        parent: Element | None,
    ):
        self.page = page
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.first_element = self.end_element = len(page.elements) + 1
        self.first_text = self.end_text = len(page.texts)

    def texts(self) -> list[str]:
        return self.page.texts[self.first_text : self.end_text]

    def text(self) -> str:
        return "".join(self.texts())

    def find_all(
        self, tag: str = "", css_class: str = "", itemprop: str = ""
    ) -> Iterator[Element]:
        """Yield the descendants that match all given filters, in document order."""
        for element in self.page.elements[self.first_element : self.end_element]:
            if (
                (not tag or element.tag == tag)
                and (
                    not css_class
                    or css_class in element.attributes.get("class", "").split()
                )
                and (not itemprop or element.attributes.get("itemprop") == itemprop)
            ):
                yield element

    def find(
        self, tag: str = "", css_class: str = "", itemprop: str = ""
    ) -> Element | None:
        return next(self.find_all(tag, css_class, itemprop), None)

    def enclosing(self, tag: str) -> Element | None:
        ancestor = self.parent
        while ancestor and ancestor.tag != tag:
            ancestor = ancestor.parent
        return ancestor


def parse_html(body: str) -> Element:
    """Parse a page and return its root. Comment and script text is ignored; unclosed elements end with their parent."""
    parser = _PageParser()
    # Treat marked sections as comments, as browsers do; the parser would raise on an unknown one.
    parser.feed(body.replace("<![", "<! ["))
    # An extra "<" flushes trailing text while leaving a truncated tag or comment unparsed.
    parser.feed("<")
    while parser.open:
        parser.close_innermost()
    return parser.elements[0]


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements: list[Element] = []
        self.texts: list[str] = []
        self.open: list[Element] = []
        self.open_tags: Counter[str] = Counter()
        self.in_text = False
        self.handle_starttag("", [])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self.open[-1] if self.open else None
        element = Element(
            self, tag, {name: value or "" for name, value in attrs}, parent
        )
        self.elements.append(element)
        self.in_text = False
        if tag not in _VOID_TAGS:
            self.open.append(element)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.in_text = False
        target_open_count = max(self.open_tags[tag] - 1, 0)
        while self.open_tags[tag] > target_open_count:
            self.close_innermost()

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag in _CODE_TAGS:
            return
        if self.in_text:
            self.texts[-1] += data
        else:
            self.texts.append(data)
        self.in_text = True

    def handle_comment(self, data: str) -> None:
        self.in_text = False

    def updatepos(self, start: int, stop: int) -> int:
        """Skip line number tracking, which is not needed here."""
        return stop

    def close_innermost(self) -> None:
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        element.end_element, element.end_text = len(self.elements), len(self.texts)
