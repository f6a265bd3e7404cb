"""Extract the main text of web pages by labelling their text blocks with a minimum cut.

Each text block is a graph node. Its terminal capacities are a logistic classifier's costs for
labelling it content or boilerplate; only their difference, the log odds, affects the cut.
Smoothness edges connect consecutive blocks and DOM siblings. Maximum flow then gives the
minimum-cost labelling, so a short line between paragraphs is kept and an isolated sentence in a
menu is dropped. Each page is processed independently, in the task that reads it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veragauge.llm.html_blocks import TextBlock, Element, SectionType, parse_page
from veragauge.llm.html_features import BlockFeatures, extract_block_features
from veragauge.llm.min_cut import find_source_side
from veragauge.llm.tasks import sanitize_utf8, map_texts, ship_library

# Default weights before any training, in log odds of a block being content.
PRIOR_WEIGHTS = BlockFeatures(
    constant=-4.0,
    length=1.5,
    link_share=-5.0,
    ends_sentence=0.5,
    is_prose=0.7,
    is_heading=0.3,
    is_headline=3.5,
    stock_phrase=-2.5,
    in_record=-7.0,
    in_body_text=5.5,
    in_content=0.5,
    in_furniture=-15.0,
)

# Penalties, also in log odds, for giving two blocks different labels.
_ADJACENT, _SIBLINGS = 0.2, 1.0
_CAPACITY_SCALE = 1000
_MAX_PROXIMITY_LEVELS = 6


def fit_block_classifier(
    pages_df: DataFrame,
    sample_size: int = 2000,
    max_blocks: int = 100_000,
    reg_param: float = 0.05,
) -> BlockFeatures:
    """Fit the classifier weights on pages whose markup identifies an ``article``.

    Labels are derived from that markup, which is then masked so the classifier generalises to pages
    without it. Returns :data:`PRIOR_WEIGHTS` if no sampled page has such markup.

    Args:
        sample_size: Approximate number of pages to sample, by a hash of their ``html``.
        max_blocks: Maximum number of labelled blocks to collect for training.
        reg_param: Strength of the L2 penalty that shrinks the weights towards the prior.
    """
    html_hash = F.xxhash64("html")
    sample_df = pages_df.filter(html_hash % (pages_df.count() // sample_size + 1) == 0)
    sample_df = sample_df.select(sanitize_utf8("html")).distinct()
    examples = map_texts(sample_df, _build_training_examples, "example array<double>")
    examples = (
        examples.orderBy(F.xxhash64("example")).limit(max_blocks).toArrow()["example"]
    )
    matrix = (
        examples.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS) + 1)
    )
    return BlockFeatures(
        *_fit_logistic_regression(matrix[:, 1:], matrix[:, 0], reg_param).tolist()
    )


def extract_main_text(
    pages_df: DataFrame, weights: BlockFeatures = PRIOR_WEIGHTS
) -> DataFrame:
    """Extract each page's main text, mapping ``page_id, url, html`` to ``page_id, url, text, n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null or empty HTML and boilerplate-only pages yield empty text.
    Pages are never truncated; null ids and duplicate rows are passed through.
    """
    ship_library(pages_df.sparkSession)

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py() or "", weights) for html in html_batch),
            pa.string(),
        )

    extracted_df = pages_df.select(
        "page_id", "url", extract(sanitize_utf8("html")).alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, weights: BlockFeatures = PRIOR_WEIGHTS) -> str:
    """Return the text of the blocks on the content side of one page's minimum cut."""
    page = parse_page(html)
    if not page.blocks:
        return ""
    features = extract_block_features(page)
    log_odds = np.array(features, float) @ weights
    terminal_capacities = np.rint(log_odds * _CAPACITY_SCALE).astype(int).tolist()
    is_content = find_source_side(
        terminal_capacities, _iter_smoothness_edges(page.blocks, features)
    )
    return "\n".join(block.text for block, keep in zip(page.blocks, is_content) if keep)


def _iter_smoothness_edges(
    blocks: list[TextBlock], features: list[BlockFeatures]
) -> Iterator[tuple[int, int, int]]:
    """Yield edges connecting each block to the previous block and its previous sibling.

    Blocks flagged as boilerplate are never connected to unflagged blocks.
    """
    last_child = {}
    for idx, block in enumerate(blocks):
        costs = {}
        if (sibling_idx := last_child.get(block.element.parent)) is not None:
            costs[sibling_idx] = _SIBLINGS
        if idx:
            proximity = _tree_proximity(blocks[idx - 1].element, block.element)
            costs[idx - 1] = _ADJACENT + _SIBLINGS * proximity
        for other_idx, cost in costs.items():
            if features[other_idx].in_furniture == features[idx].in_furniture:
                yield other_idx, idx, round(cost * _CAPACITY_SCALE)
        if not features[idx].in_furniture:
            last_child[block.element.parent] = idx


def _tree_proximity(left: Element, right: Element) -> float:
    """Return a proximity score: 1 for siblings, halved for each extra step of tree distance."""
    for distance in range(_MAX_PROXIMITY_LEVELS):
        if left is right:
            return 0.5 ** max(distance - 2, 0)
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
    return 0


def _build_training_examples(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Build a ``[label, *features]`` row for each block of the pages that contain an article.

    Features are computed with section types masked, since the labels are derived from them.
    """
    examples = []
    for html in chunk["text"].to_pylist():
        page = parse_page(html or "")
        if any(element.part is SectionType.ARTICLE for element in page.elements):
            labels = [
                f.in_body_text and not f.in_furniture
                for f in extract_block_features(page)
            ]
            for element in page.elements:
                element.part = SectionType.UNSAID
            masked_features = extract_block_features(page)
            examples += [
                np.array([label, *row], float)
                for label, row in zip(labels, masked_features)
            ]
    return pa.record_batch({"example": pa.array(examples, pa.list_(pa.float64()))})


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, reg_param: float
) -> np.ndarray:
    """Minimise the mean log loss plus the L2 penalty. Steps use a bound on the Hessian (Böhning and
    Lindsay, 1988), which guarantees monotonic descent and convergence."""
    weights = prior = np.array(PRIOR_WEIGHTS)
    num_rows = max(len(labels), 1)
    hessian_bound = features.T @ features / (4 * num_rows) + reg_param * np.eye(
        len(prior)
    )
    while True:
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        step = np.linalg.solve(
            hessian_bound,
            features.T @ errors / num_rows + reg_param * (weights - prior),
        )
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            return weights
