"""Extract text and attributes from HTML that may be malformed or truncated.

Spark's XPath functions need well-formed XML, so parsing runs in Python, one Arrow batch at a time.
Comments, scripts and styles are ignored. An unclosed element is implicitly closed with its parent,
and a ``p`` is also closed by the next ``p``.
"""

import re
import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from html import unescape
from html.entities import html5
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TAG_BODY = r"""(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*+"""
MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (script|style)(?=[\s/>]){_TAG_BODY}.*?(?:</\1\s*>|\Z)   # a script or style with its content
      | (/?[a-z][^\s/>]*+)(?:({_TAG_BODY})>|.*)                 # a tag's name and, unless cut off, its body
      | !--.*?(?:-->|\Z)                                        # a comment
      | [!?][^>]*>?                                             # a declaration
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
SELF_CLOSING_PATTERN = re.compile(r"""(?:\A|[\s"'])/\Z""")
_CHAR_REFERENCE_PATTERN = re.compile(
    r"&(?:#\w+;?|([a-zA-Z0-9]++(?:;|(?!=))))", re.ASCII
)


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag and, optionally, attribute value. For ``class``, one whole token must match."""

    tag: str
    attribute: str | None = None
    value: str | None = None


@dataclass(frozen=True)
class ExtractionRule:
    """Extracts the text of each ``target`` element or, if ``attribute`` is set, that attribute where present.

    ``within`` limits the search to descendants of the first matching container, or of all with ``every_container``.
    """

    target: Selector
    within: Selector | None = None
    attribute: str | None = None
    first_only: bool = False
    every_container: bool = False


def _unescape_attribute(value: str) -> str:
    """Decode character references, preserving query string parameters such as ``&section=``."""
    return _CHAR_REFERENCE_PATTERN.sub(
        lambda match: (
            unescape(match[0]) if not match[1] or match[1] in html5 else match[0]
        ),
        value,
    )


class _ParsedPage:
    """A page parsed into a sequence of tags. Elements are identified by start tag index; the document root is -1."""

    def __init__(self, html: str):
        # The split returns each text segment followed by the three capture groups of the next markup match.
        parts = MARKUP_PATTERN.split(html)
        self._texts = parts[0::4]
        tags = parts[2::4]
        self._bodies = parts[3::4]
        self._starts: dict[str, list[int]] = defaultdict(list)
        self._ends: dict[int, int] = {}
        self._pair_tags(tags)

    def _pair_tags(self, tags: list[str | None]) -> None:
        """Index element start positions by tag name, and record each element's end position."""
        open_elements, open_counts = [], defaultdict(int)
        for index, (tag, body) in enumerate(zip(tags, self._bodies)):
            if body is None:
                continue
            is_closing = tag[0] == "/"
            name = tag.lstrip("/").lower()
            if (is_closing or name == "p") and open_counts[name]:
                closed_name = None
                while closed_name != name:
                    closed_name, start = open_elements.pop()
                    open_counts[closed_name] -= 1
                    self._ends[start] = index
            if is_closing:
                continue
            self._starts[name].append(index)
            if name in VOID_TAGS or (
                body.endswith("/") and SELF_CLOSING_PATTERN.search(body)
            ):
                self._ends[index] = index
            else:
                open_elements.append((name, index))
                open_counts[name] += 1

    def values(self, rule: ExtractionRule) -> list[str]:
        """Return the values that ``rule`` extracts from this page, in document order."""
        containers = self._find(rule.within, -1) if rule.within else [-1]
        extracted = (
            (
                self._attribute(element, rule.attribute)
                if rule.attribute
                else self._text(element)
            )
            for container in islice(containers, None if rule.every_container else 1)
            for element in self._find(rule.target, container)
        )
        return list(
            islice(
                (value for value in extracted if value is not None),
                1 if rule.first_only else None,
            )
        )

    def _end(self, element: int) -> int:
        return self._ends.get(element, len(self._bodies))

    def _find(self, selector: Selector, ancestor: int) -> Iterator[int]:
        starts = self._starts[selector.tag]
        for element in starts[
            bisect_right(starts, ancestor) : bisect_left(starts, self._end(ancestor))
        ]:
            if selector.attribute is None:
                yield element
            elif (value := self._attribute(element, selector.attribute)) is not None:
                if selector.value in (
                    value.split() if selector.attribute == "class" else [value]
                ):
                    yield element

    def _attribute(self, element: int, attribute_name: str) -> str | None:
        for name, *value_groups in ATTRIBUTE_PATTERN.findall(self._bodies[element]):
            if name.lower() == attribute_name:
                return _unescape_attribute("".join(value_groups))
        return None

    def _text(self, element: int) -> str:
        return "".join(map(unescape, self._texts[element + 1 : self._end(element) + 1]))


def extract_html_fields(
    html: Column | str, rules: Mapping[str, ExtractionRule]
) -> Column:
    """Return a struct with one array of extracted strings per rule, in document order. Each page is parsed once."""
    arrow_type = pa.struct([(name, pa.list_(pa.string())) for name in rules])

    def extract_batch(batch: pa.Array) -> pa.Array:
        pages = (_ParsedPage(text or "") for text in batch.to_pylist())
        return pa.array(
            [tuple(map(page.values, rules.values())) for page in pages], arrow_type
        )

    spark_type = ", ".join(f"{name} array<string>" for name in rules)
    return F.arrow_udf(extract_batch, spark_type)(F.make_valid_utf8(html))


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
