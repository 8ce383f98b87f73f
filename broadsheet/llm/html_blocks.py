"""Split HTML pages into leaf text blocks and extract tag path, word and shape features for each block."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from itertools import zip_longest
from zlib import crc32

import numpy as np

from broadsheet.functions.markup import (
    ATTRIBUTE_PATTERN,
    MARKUP_PATTERN,
    SELF_CLOSING_PATTERN,
    VOID_TAGS,
)
from broadsheet.llm.arrays import sizes_to_offsets, hash_words

PATH_FEATURES = 2**14
WORD_FEATURES = 2**12
SHAPE_FEATURES = 15

# Stop accumulating inherited path features at this size, so memory stays linear for deeply nested markup.
_RICH_PATH_THRESHOLD = 256

# Inline elements that do not end a block, elements whose text is not rendered, and document-level wrappers.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object select svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Open elements that each start tag implicitly closes. Any block-level start tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_ATTRIBUTE_HINT_PATTERN = re.compile("class|id|role|hidden|none", re.IGNORECASE)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]{2,}|[A-Z]{2,}")
# Modifier classes such as has-sidebar or tag-social do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass(frozen=True)
class FeatureBags:
    """One bag of hashed features per item, stored as a flat ``features`` array with per-bag ``counts``."""

    features: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Blocks:
    """The text blocks of a batch of pages, in order. Blocks with the same tag path share an entry in ``paths``."""

    texts: list[str]
    page_lengths: np.ndarray
    paths: FeatureBags
    path_of_block: np.ndarray
    words: FeatureBags
    shapes: np.ndarray


@dataclass(frozen=True, slots=True)
class _TagPath:
    number: int
    tag: str
    inherited: frozenset[int]
    own: frozenset[int]
    unseen: bool


class _BlockSplitter:
    """Accumulates blocks across pages. Each element is stored as [start block, end block (exclusive), parent]."""

    def __init__(self):
        self.paths: dict[tuple, _TagPath] = {
            (): _TagPath(0, "", frozenset(), frozenset(), False)
        }
        self.elements: list[list[int]] = []
        self.texts: list[str] = []
        self.blocks: list[tuple] = []

    def read(self, html: str) -> int:
        """Parse a page, append its blocks and return the number of blocks added."""
        start = len(self.texts)
        self._open, self._open_tags = [(len(self.elements), self.paths[()])], Counter()
        self.elements.append([start, start, len(self.elements)])
        self._pending, self._lead, self._linked, self._in_link, self._lowest = (
            [],
            None,
            0,
            False,
            1,
        )
        tokens = MARKUP_PATTERN.split(html)
        for text, tag, raw_attrs in zip_longest(
            tokens[0::4], tokens[2::4], tokens[3::4]
        ):
            if (
                text
                and (self._pending or not text.isspace())
                and not self._open[-1][1].unseen
            ):
                self._pending.append(unescape(text))
                self._linked += len(text.strip()) if self._in_link else 0
            if raw_attrs is not None:
                self._tag(tag.lstrip("/").lower(), tag[0] == "/", raw_attrs)
        self._end_block()
        while self._open:
            self._close()
        return len(self.texts) - start

    def _tag(self, name: str, is_end_tag: bool, raw_attrs: str) -> None:
        if name in _INLINE_TAGS:
            self._in_link = not is_end_tag if name == "a" else self._in_link
            if not self._pending:
                self._lead = (
                    None
                    if is_end_tag
                    else self._path(self._open[-1][1], name, raw_attrs)
                )
        elif name not in _DOCUMENT_TAGS:
            if name not in _HIDDEN_TAGS and not self._open[-1][1].unseen:
                self._end_block()
            if is_end_tag:
                if self._open_tags[name]:
                    while self._close() != name:
                        pass
            elif name not in VOID_TAGS and not (
                raw_attrs.endswith("/") and SELF_CLOSING_PATTERN.search(raw_attrs)
            ):
                self._start(name, raw_attrs)

    def _start(self, name: str, raw_attrs: str) -> None:
        while name not in _HIDDEN_TAGS and (
            self._open[-1][1].tag == "p"
            or self._open[-1][1].tag in _IMPLIED_END_TAGS.get(name, ())
        ):
            self._close()
        parent, path = self._open[-1]
        self._open.append((len(self.elements), self._path(path, name, raw_attrs)))
        self._open_tags[name] += 1
        self.elements.append([len(self.texts), 0, parent])

    def _close(self) -> str:
        element, path = self._open.pop()
        self.elements[element][1] = len(self.texts)
        self._open_tags[path.tag] -= 1
        self._lowest = min(self._lowest, len(self._open))
        self._in_link = False
        return path.tag

    def _path(self, parent: _TagPath, tag: str, raw_attrs: str) -> _TagPath:
        key = (
            parent.number,
            tag,
            (
                raw_attrs
                if raw_attrs and _ATTRIBUTE_HINT_PATTERN.search(raw_attrs)
                else ""
            ),
        )
        if key not in self.paths:
            attributes = {
                name.lower(): "".join(value_groups)
                for name, *value_groups in ATTRIBUTE_PATTERN.findall(key[2])
            }
            hints = _MODIFIER_CLASS_PATTERN.sub(
                "",
                " ".join(attributes.get(name, "") for name in ("class", "id", "role")),
            )
            prefixes = [
                f".{word.lower()[:size]}"
                for word in _NAME_TOKEN_PATTERN.findall(hints)
                for size in (4, 7)
            ]
            hidden = (
                tag in _HIDDEN_TAGS
                or "hidden" in attributes
                or _DISPLAY_NONE_PATTERN.search(attributes.get("style", ""))
            )
            own_features = _hash_features(
                [
                    f">{tag}",
                    f"{parent.tag}>{tag}",
                    *(f">{prefix}" for prefix in prefixes),
                ]
            )
            inherited_features = parent.inherited | _hash_features(
                [tag, *prefixes] if len(parent.inherited) < _RICH_PATH_THRESHOLD else []
            )
            self.paths[key] = _TagPath(
                len(self.paths),
                tag,
                inherited_features,
                own_features,
                parent.unseen or bool(hidden),
            )
        return self.paths[key]

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            element, path = self._open[-1]
            self.texts.append(text)
            self.blocks.append(
                (
                    (self._lead or path).number,
                    element,
                    len(text),
                    min(self._linked, len(text)),
                    len(self._open),
                    self._lowest,
                    path.tag == "h1",
                    text[-1] in ".!?",
                )
            )
            self._lowest = len(self._open)
        self._pending, self._lead, self._linked = [], None, 0


def _hash_features(features: Iterable[str]) -> frozenset[int]:
    return frozenset(crc32(feature.encode()) % PATH_FEATURES for feature in features)


def split_pages(pages: Iterable[str]) -> Blocks:
    """Split pages into non-blank text blocks at block-level tags and line breaks.

    HTML entities are decoded and whitespace is collapsed. Scripts, styles, comments and hidden elements are
    skipped. An unclosed element is closed with its parent.
    """
    splitter = _BlockSplitter()
    page_lengths = np.array([splitter.read(page) for page in pages], np.int64)
    path_ids, *block_stats = np.array(splitter.blocks, np.int64).reshape(-1, 8).T
    paths = [sorted(path.inherited | path.own) for path in splitter.paths.values()]
    path_bags = FeatureBags(
        np.array([feature for path in paths for feature in path], np.int64),
        np.array([*map(len, paths)]),
    )
    hashes, counts = hash_words(splitter.texts)
    shapes = _compute_shape_features(
        np.array(splitter.elements, np.int64).reshape(-1, 3),
        page_lengths,
        path_ids,
        *block_stats,
    )
    word_bags = FeatureBags((hashes % WORD_FEATURES).view(np.int64), counts)
    return Blocks(splitter.texts, page_lengths, path_bags, path_ids, word_bags, shapes)


def _compute_shape_features(
    elements: np.ndarray,
    page_lengths: np.ndarray,
    path_ids: np.ndarray,
    *block_stats: np.ndarray,
) -> np.ndarray:
    """Compute each block's length, link density, DOM distance from the previous block and ancestor statistics."""
    element, length, link_length, depth, min_depth, is_headline, ends_sentence = (
        block_stats
    )
    page_ids = np.repeat(np.arange(len(page_lengths)), page_lengths)
    prose_cumsum = sizes_to_offsets(length - link_length)
    link_cumsum = sizes_to_offsets(link_length)
    headline_cumsum = sizes_to_offsets(is_headline)
    page_prose_chars = (
        np.diff(prose_cumsum[sizes_to_offsets(page_lengths)])[page_ids] + 1
    )
    has_previous = np.arange(len(page_ids)) > sizes_to_offsets(page_lengths)[page_ids]
    columns = [
        np.log1p(np.minimum(length, 1000)) / 3 - 1,
        link_length / length,
        ends_sentence,
        np.tanh((depth - min_depth) / 2),
        np.tanh((np.roll(depth, 1) - min_depth) / 2) * has_previous,
        (np.roll(path_ids, 1) == path_ids) & has_previous,
    ]
    for _ in range(3):
        element = elements[element, 2]
        start = elements[element, 0]
        end = elements[element, 1]
        prose_chars = prose_cumsum[end] - prose_cumsum[start]
        link_chars = link_cumsum[end] - link_cumsum[start]
        columns += [
            prose_chars / page_prose_chars,
            link_chars / (prose_chars + link_chars),
            headline_cumsum[end] > headline_cumsum[start],
        ]
    return np.column_stack(columns).astype(np.float32)
