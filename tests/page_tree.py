"""Simple but slow reference parser that builds a full element tree to validate news page extraction."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from html.parser import HTMLParser

from broadsheet.functions.dates import CZECH_MONTHS


@dataclass
class Element:
    tag: str = ""
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def descendants(self) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def select(
        self, tag: str, css_class: str | None = None, **attributes: str
    ) -> list["Element"]:
        return [
            element
            for element in self.descendants()
            if element.tag == tag
            and attributes.items() <= element.attributes.items()
            and css_class in [None, *element.attributes.get("class", "").split()]
        ]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element()]

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            self.handle_endtag("p")
        element = Element(tag, {name: value or "" for name, value in attrs})
        self.path[-1].children.append(element)
        if tag not in ("img", "br", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def _parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(re.sub(r"</?[a-zA-Z][^>]*\Z", "", html or ""))
    builder.close()
    return builder.path[0]


def _select_within(containers: list[Element], *selector: str) -> list[Element]:
    return [
        element for container in containers for element in container.select(*selector)
    ]


def extract_links(html: str | None) -> list[str]:
    anchors = _select_within(
        _parse(html).select("div", "list-art")[:1], "a", "art-link"
    )
    return [
        anchor.attributes["href"] for anchor in anchors if "href" in anchor.attributes
    ]


def _parse_timestamp(date_text: str) -> datetime | None:
    match = re.fullmatch(
        r"(\d\d?)\. (\w+) (\d{4})(?: (\d\d?):(\d\d?))?",
        date_text.partition(",")[0].strip().lower(),
    )
    if not match or match[2] not in CZECH_MONTHS:
        return None
    day, month, year, hour, minute = match.groups("0")
    try:
        return datetime(
            int(year),
            CZECH_MONTHS.index(month) % 12 + 1,
            int(day),
            int(hour),
            int(minute),
        )
    except ValueError:
        return None


def extract_article(html: str) -> dict:
    page = _parse(html)
    blocks = page.select("div", "opener")[:1] + _select_within(
        page.select("div", id="art-text")[:1], "p"
    )
    raw_date = next((span.text for span in page.select("span", "time")), "")
    date_text = " ".join(re.sub("[\r\n\t]", "", raw_date).split())
    discussion_spans = _select_within(
        page.select("li", "community-discusion")[:1], "span"
    )
    return {
        "title": next(
            (heading.text for heading in page.select("h1", itemprop="name headline")),
            None,
        ),
        "content": "".join(f"{block.text}\n" for block in blocks),
        "category": [
            link.text
            for link in _select_within(page.select("ul", "iph-breadcrumb")[:1], "a")
        ],
        "img_count": len(_select_within(page.select("div", "art-full"), "img")),
        "original_created_date": date_text or None,
        "formatted_created_date": _parse_timestamp(date_text),
        "discussion_count": next(
            (
                int(re.search("[0-9]+", f"{span.text} 0")[0])
                for span in discussion_spans
            ),
            None,
        ),
    }
