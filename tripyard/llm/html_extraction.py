"""Main-text extraction from web pages, using a tree-structured graphical model of the DOM.

A node is labelled positive if it contains any article text. Parent-child potentials propagate
evidence in both directions, so a long paragraph in the comments section is dropped while a
one-word paragraph inside the article is kept.
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions import ColumnOrName
from tripyard.llm.batches import map_texts
from tripyard.llm.documents import null_to_empty
from tripyard.llm.page_features import PageBatch
from tripyard.llm.tree_model import TreeModel, Trees

MAX_TRAINING_PAGES = 5_000

_PAGES_PER_STEP = 25


def fit_extractor(
    labelled: DataFrame, max_pages: int = MAX_TRAINING_PAGES, steps: int = 1_000
) -> TreeModel:
    """Train an extractor on ``html`` pages and their expected main ``text``, one block per line.

    Training uses a hash-based sample of at most ``max_pages`` rows. Nulls are treated as empty
    strings, and other columns are ignored. A model trained on no pages extracts no text.
    """
    pages = labelled.select(
        *(null_to_empty(name).alias(name) for name in ("html", "text"))
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("html", "text"), 32) / 2.0**32
    sample = pages.filter(uniform_hash * labelled.count() < max_pages)
    rows = sample.orderBy(uniform_hash).limit(max_pages).collect()
    starts = range(0, len(rows), _PAGES_PER_STEP)
    return TreeModel.fit(
        [_build_training_batch(rows[i : i + _PAGES_PER_STEP]) for i in starts], steps
    )


def extract_main_text(html: ColumnOrName, model: TreeModel) -> Column:
    """Extract text blocks with content probability above 0.5, one per line in document order.

    HTML entities are decoded, and whitespace within a block is collapsed to a single space. Nulls
    and pages without an article yield an empty string. Pages are never truncated by length or depth.
    No other column is read, so duplicate pages yield identical text. Empty input yields no rows.
    """
    return map_texts(html, lambda htmls: extract_batch(htmls, model), "string")


def extract_batch(htmls: list[bytes], model: TreeModel) -> list[str]:
    """Extract the main text from in-memory UTF-8 pages. See :func:`extract_main_text`."""
    pages = PageBatch(htmls)
    is_content = model.marginals(pages.trees()) > 0.5
    blocks = [
        node.text if keep else ""
        for node, keep in zip(pages.nodes, is_content.tolist())
    ]
    return [
        "\n".join(filter(None, blocks[start:end]))
        for start, end in pairwise(pages.bounds)
    ]


def _build_training_batch(rows: list[tuple[str, str]]) -> tuple[Trees, np.ndarray]:
    pages = PageBatch([html.encode() for html, _ in rows])
    is_content = []
    for (_, text), (start, end) in zip(rows, pairwise(pages.bounds)):
        expected_lines = {" ".join(line.split()) for line in text.split("\n")} - {""}
        is_content += [node.text in expected_lines for node in pages.nodes[start:end]]
    return pages.trees(), (pages.subtree_sums(np.array(is_content)) > 0).astype(
        np.int64
    )
