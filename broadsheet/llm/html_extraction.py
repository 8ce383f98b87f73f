"""Extract the main text of web pages by labelling their text blocks with a recurrent model."""

from collections.abc import Sequence
from difflib import SequenceMatcher
from itertools import compress, pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.arrays import sizes_to_offsets, slice_batches
from broadsheet.llm.block_labeller import BlockLabeller, train_labeller
from broadsheet.llm.columns import bounded_sample, sanitize_utf8
from broadsheet.llm.html_blocks import Blocks, split_pages
from broadsheet.llm.html_layouts import generate_random_page
from broadsheet.workspace import materialize

_BATCH_PAGES = 24
_SLICE_BYTES = 1 << 20
_PASSAGES_PER_PAGE = 16
_PROSE_CHARACTERS = 1200


def generate_synthetic_pages(
    pages: DataFrame,
    count: int = 4800,
    sample_pages: int = 256,
    seed: int = 0,
    html_column: str = "html",
) -> DataFrame:
    """Generate ``count`` training rows of ``html, text`` for use when no labelled pages are available.

    The text comes from a few passages per page in a hash-based sample of at most ``sample_pages`` input pages.
    See :mod:`html_layouts`.
    """

    def sample_passages(batch: pa.Array) -> pa.Array:
        passages = []
        for page in batch.to_pylist():
            texts = [
                text[:_PROSE_CHARACTERS].strip()
                for text in split_pages([page]).texts
                if text.count(" ") > 3
            ]
            passages.append(
                Random(seed).sample(texts, min(len(texts), _PASSAGES_PER_PAGE))
            )
        return pa.array(passages, pa.list_(pa.string()))

    sample = bounded_sample(
        pages.select(sanitize_utf8(html_column).alias("html")),
        "html",
        sample_pages,
        seed,
    )
    texts = sample.select(
        F.explode(F.arrow_udf(sample_passages, "array<string>")("html"))
    )
    prose = sorted({text for (text,) in texts.collect()}) or [
        "This stands in where the pages have no prose."
    ]

    def generate_pages(page_ids: pa.Array) -> pa.Array:
        generated = [
            generate_random_page(prose, seed * count + page_id)
            for page_id in page_ids.to_pylist()
        ]
        return pa.array(
            generated, pa.struct({"html": pa.string(), "text": pa.string()})
        )

    page = F.arrow_udf(generate_pages, "html string, text string")("id")
    return materialize(
        pages.sparkSession.range(count).select(page.alias("page")).select("page.*")
    )


def fit_block_labeller(
    labelled_pages: DataFrame,
    max_training_pages: int = 4800,
    steps: int = 600,
    seed: int = 0,
    html_column: str = "html",
    text_column: str = "text",
) -> BlockLabeller:
    """Train a block labeller on a hash-based sample of at most ``max_training_pages`` pages.

    ``text_column`` must contain each page's main text, one block per line.
    """
    examples = labelled_pages.select(
        sanitize_utf8(html_column).alias("html"),
        sanitize_utf8(text_column).alias("text"),
    )
    sample = (
        bounded_sample(examples, "html", max_training_pages, seed)
        .toArrow()
        .combine_chunks()
    )
    batches = []
    for batch in sample.to_batches(_BATCH_PAGES):
        blocks = split_pages(batch["html"].to_pylist())
        if blocks.texts:
            batches.append((blocks, _label_blocks(blocks, batch["text"].to_pylist())))
    if not batches:
        raise ValueError("there is no page with text to train on")
    return train_labeller(batches, steps, seed)


def _label_blocks(blocks: Blocks, main_texts: Sequence[str]) -> np.ndarray:
    """Label main text blocks 1 and all other blocks 0.

    Sequence alignment distinguishes a headline from a duplicate of it in a menu.
    """
    labels = np.zeros(len(blocks.texts), np.float32)
    for (start, end), text in zip(
        pairwise(sizes_to_offsets(blocks.page_lengths)), main_texts
    ):
        lines = [" ".join(line.split()) for line in text.split("\n")]
        for offset, _, size in SequenceMatcher(
            None, blocks.texts[start:end], lines, False
        ).get_matching_blocks():
            labels[start + offset : start + offset + size] = 1
    return labels


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, html_column: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``.

    The labeller scores every block of the page. Blocks classified as main text are joined with newlines in page
    order, with HTML entities decoded and whitespace collapsed. No shuffle is required.

    Null pages, empty pages and pages without main text produce an empty string. Malformed HTML is parsed on a
    best-effort basis. Duplicate rows are preserved. Existing ``text`` and ``n_chars`` columns are overwritten and
    all other columns pass through. Empty input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        texts = []
        for chunk in slice_batches(
            [pa.record_batch({"html": batch})], "html", _SLICE_BYTES
        ):
            blocks = split_pages(chunk["html"].to_pylist())
            is_main_text = (labeller.logits(blocks) > 0).tolist()
            for start, end in pairwise(sizes_to_offsets(blocks.page_lengths)):
                texts.append(
                    "\n".join(
                        compress(blocks.texts[start:end], is_main_text[start:end])
                    )
                )
        return pa.array(texts, pa.string())

    extracted = pages.withColumn(
        "text", F.arrow_udf(extract_batch, "string")(sanitize_utf8(html_column))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
