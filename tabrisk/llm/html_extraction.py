"""Extract the main text of web pages by classifying each block with a decision tree.

The features are the word counts and link densities of a block and its neighbours (Kohlschütter, Fankhauser and Nejdl,
2010), plus the block's position in the page. The tree is trained on labelled pages with MLlib, then serialized with
the tasks that parse the pages, so extraction takes a single pass with no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.columns import make_batched_udf, utf8_bytes
from tabrisk.llm.html_blocks import extract_blocks
from tabrisk.runtime import checkpoint, scratch_folder, scratch_scope


class Node(NamedTuple):
    """Decision tree node. Values <= ``threshold`` go to the left child; a negative ``left`` marks a leaf."""

    is_content: bool
    feature: int
    threshold: float | None
    left: int
    right: int


def label_blocks(pages: DataFrame) -> DataFrame:
    """Return ``features`` and a binary ``label`` per block, given pages with ``html`` and ground-truth ``main_text``."""

    def label_page(page: dict) -> list[tuple]:
        main_text = f" {' '.join(page['main_text'].decode(errors='replace').split())} "
        blocks = extract_blocks(page["html"].decode(errors="replace"))
        return [
            (list(features), float(f" {text} " in main_text))
            for text, features in blocks
        ]

    label_udf = make_batched_udf(
        pages.sparkSession,
        lambda: label_page,
        "array<struct<features array<double>, label double>>",
    )
    return pages.select(
        F.inline(
            label_udf(
                F.struct(
                    utf8_bytes("html").alias("html"),
                    utf8_bytes("main_text").alias("main_text"),
                )
            )
        )
    )


@dataclass(frozen=True)
class BlockClassifier:
    """A decision tree over ``html_blocks.BlockFeatures``. Node 0 is the root."""

    nodes: Mapping[int, Node]

    def is_content(self, features: Sequence[float]) -> bool:
        """Predict whether a block is part of the main content."""
        node = self.nodes[0]
        while node.left >= 0:
            node = self.nodes[
                node.left if features[node.feature] <= node.threshold else node.right
            ]
        return node.is_content

    def main_text(self, source: bytes) -> str:
        """Return the main content blocks in document order, joined by single spaces."""
        blocks = extract_blocks(source.decode(errors="replace"))
        return " ".join(text for text, features in blocks if self.is_content(features))


def fit_block_classifier(
    blocks: DataFrame, max_depth: int = 7, min_leaf_blocks: int = 8
) -> BlockClassifier:
    """Train the classifier on the full output of ``label_blocks``, which must not be empty."""
    training_data = checkpoint(
        blocks.select(array_to_vector("features").alias("features"), "label")
    )
    if not training_data.count():
        raise ValueError("The block classifier needs labelled pages with some text")
    estimator = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=min_leaf_blocks, maxBins=128, seed=42
    )
    split_exprs = [
        "split.featureIndex",
        "get(split.leftCategoriesOrThreshold, 0)",
        "leftChild",
        "rightChild",
    ]
    with scratch_scope(), scratch_folder(blocks.sparkSession) as model_path:
        estimator.fit(training_data).save(model_path)
        tree_nodes = blocks.sparkSession.read.parquet(f"{model_path}/data").selectExpr(
            "id", "prediction = 1", *split_exprs
        )
        return BlockClassifier({row[0]: Node(*row[1:]) for row in tree_nodes.collect()})


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier, html_column: str = "html"
) -> DataFrame:
    """Add each page's main content as ``text`` and its length as ``n_chars``.

    Null, empty or boilerplate-only HTML yields an empty string. Pages of any length or nesting depth are parsed in
    full, in linear time. Rows are processed independently, so duplicates get the same result and empty input gives
    empty output. The added columns overwrite existing columns with the same names.
    """
    main_text_udf = make_batched_udf(
        pages.sparkSession, lambda: classifier.main_text, "string"
    )
    return pages.withColumn("text", main_text_udf(utf8_bytes(html_column))).withColumn(
        "n_chars", F.length("text").cast("long")
    )
