"""Train the node classifier and decode its scores into a consistent node selection for each page."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.arrays import change_mask, split_batches
from lintel.llm.columns import null_to_empty
from lintel.llm.extraction.boosting import BoostedTrees, fit_trees
from lintel.llm.extraction.dom import Nodes, parse_pages
from lintel.llm.extraction.features import node_features, subtree_sums
from lintel.sources.sizes import repartition_small_input

HTML_BYTES_PER_BATCH = 1 << 20


def fit_extractor(
    labelled_df: DataFrame,
    max_pages: int = 2000,
    nodes_per_page: int = 32,
    num_trees: int = 120,
    depth: int = 6,
) -> BoostedTrees:
    """Train a main text classifier on up to ``max_pages`` pages, sampling up to ``nodes_per_page`` nodes from each.

    Text in the ``html`` column is labelled as main text if the nearest ancestor with a ``data-main-text``
    attribute has it set to "1". Pages are sampled by content hash.
    """

    def sample_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", HTML_BYTES_PER_BATCH):
            nodes = _parse(batch["html"])
            matrix = np.vstack(
                [subtree_sums(nodes, nodes.is_main) > 0, node_features(nodes)],
                dtype=np.float32,
            ).T
            pages = zip(
                np.split(matrix, np.flatnonzero(nodes.depth == 0)[1:]),
                batch["html"].to_pylist(),
            )
            samples = [
                np.random.default_rng(zlib.crc32(html)).permutation(rows)[
                    :nodes_per_page
                ]
                for rows, html in pages
            ]
            yield pa.record_batch(
                {
                    "nodes": [rows.tobytes() for rows in samples],
                    "width": [len(matrix.T)] * len(samples),
                }
            )

    pages = (
        labelled_df.select(F.col("html").cast("binary"))
        .dropna()
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    examples = sorted(
        pages.repartition(8)
        .mapInArrow(sample_examples, "nodes binary, width long")
        .collect()
    )
    if not examples:
        raise ValueError("There is no labelled page to learn from")
    matrix = (
        np.frombuffer(b"".join(row.nodes for row in examples), np.float32)
        .reshape(-1, examples[0].width)
        .T.copy()
    )
    return fit_trees(matrix[1:], matrix[0], num_trees, depth, rate=0.3)


def extract_articles(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``text`` column with the main text of the full ``html``, one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed. A line break ends a block. Scripts,
    styles, controls and hidden elements are skipped. Pages that are null, empty or have no main text yield an empty
    string. Rows are scored independently, so duplicates get the same result. An existing ``text`` column is replaced.
    """

    @F.arrow_udf("string")
    def extract_main_text(html: pa.Array) -> pa.Array:
        chunks = []
        for batch in split_batches(
            [pa.record_batch({"html": html})], "html", HTML_BYTES_PER_BATCH
        ):
            nodes = _parse(batch["html"])
            blocks = [[] for _ in range(len(batch))]
            selected = np.flatnonzero(
                decode(nodes, model.log_odds(node_features(nodes)))
                & (nodes.characters > 0)
            )
            for node, page in zip(selected.tolist(), nodes.page[selected].tolist()):
                blocks[page].append(nodes.texts[node])
            chunks.append(pa.array(map("\n".join, blocks), pa.string()))
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return repartition_small_input(pages).withColumn(
        "text", extract_main_text(null_to_empty("html").cast("binary"))
    )


def decode(nodes: Nodes, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely node mask in which an element is selected if and only if at least one child is.

    A bottom-up pass scores each node as its log odds plus the scores of its best subset of children: all those with
    a positive score, or the highest-scoring one if there are none. A top-down pass then recovers the selection.
    """
    order = np.argsort(nodes.depth, kind="stable")
    levels = np.split(order, np.flatnonzero(change_mask(nodes.depth[order]))[1:])
    scores = log_odds.astype(float)
    child_gains = np.zeros(len(order))
    best_child_score = np.where(nodes.characters > 0, 0, -np.inf)
    for level in reversed(levels):
        scores[level] += child_gains[level] + np.minimum(best_child_score[level], 0)
        if nodes.depth[level[0]]:
            np.add.at(child_gains, nodes.parent[level], np.maximum(scores[level], 0))
            np.maximum.at(best_child_score, nodes.parent[level], scores[level])
    selected = (scores > 0) | (nodes.depth > 0) & (
        scores == best_child_score[nodes.parent]
    )
    for level in levels[1:]:
        selected[level] &= selected[nodes.parent[level]]
    return selected


def _parse(pages: pa.Array) -> Nodes:
    return parse_pages(html.decode(errors="replace") for html in pages.to_pylist())
