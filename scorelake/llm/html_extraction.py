"""Extract the main text from HTML by classifying text blocks (Kohlschütter et al., 2010).

A decision tree classifies each block using its word count and link density, those of its two
neighbours, and a few structural features. The tree is trained with MLlib on a small labelled
dataset, then compiled to a column expression over each page's array of blocks, so inference needs
no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scorelake.errors import EmptyResultError
from scorelake.functions.draws import draw
from scorelake.llm import arrays
from scorelake.llm.frames import MEGABYTE, unique_column_name
from scorelake.llm.html_blocks import BLOCK_SCHEMA, Block, text_blocks
from scorelake.llm.html_examples import generate_labelled_pages
from scorelake.operators.columns import column
from scorelake.runtime import materialize

# Each feature is a (field, offset) pair for the current (0), previous (-1) or next (1) block.
FEATURES = (
    *((field, 0) for field in Block._fields[1:]),
    *(
        (field, offset)
        for offset in (-1, 1)
        for field in ("words", "link_density", "in_body")
    ),
)
MAX_TRAINING_PAGES = 2_000
_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class SplitNode:
    """A decision tree node. Each child is another split or a boolean leaf, true for main text."""

    feature: tuple[str, int]
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


def train_block_tree(
    labelled_df: DataFrame, max_depth: int = 8, max_pages: int = MAX_TRAINING_PAGES
) -> SplitNode | bool:
    """Train the block classifier on ``html`` and ``text``, which has one line per block to keep.

    Training uses a deterministic sample of at most ``max_pages`` rows. Rows with a null in either
    column are dropped, while an empty ``text`` labels the page as having no main content. Other
    columns are ignored. Raises ``EmptyResultError`` if the sampled pages contain no text blocks.
    """
    valid_df = labelled_df.select("html", "text").dropna()
    sample = valid_df.orderBy(draw("labelled page", 0, "html", "text")).limit(max_pages)
    pages = sample.select(_extract_blocks(F.col("html")).alias("blocks"), "text")
    blocks = pages.select("*", F.posexplode("blocks").alias("place", "block"))
    features = F.array(
        *(F.expr(_feature_sql(feature, "blocks")) for feature in FEATURES)
    )
    is_main = F.array_contains(F.split("text", "\n"), F.col("block.text"))
    train_df = blocks.select(
        features.alias("features"), F.when(is_main, 1).otherwise(0).alias("y")
    )
    # The training set is small; one sorted partition makes the tree reproducible on any cluster.
    train_df = materialize(
        train_df.repartition(1).sortWithinPartitions("features", "y")
    )
    if train_df.isEmpty():
        raise EmptyResultError("the labelled pages hold no text block")
    classifier = DecisionTreeClassifier(
        labelCol="y", maxDepth=max_depth, maxBins=64, minInstancesPerNode=5, seed=0
    )
    model = classifier.fit(train_df.withColumn("features", array_to_vector("features")))
    return _parse_tree(line.strip() for line in model.toDebugString.splitlines()[1:])


def train_default_block_tree(spark: SparkSession) -> SplitNode | bool:
    """Train the block classifier on the built-in synthetic pages."""
    pages = pa.table(list(zip(*generate_labelled_pages())), names=["html", "text"])
    return train_block_tree(spark.createDataFrame(pages))


def extract_main_text(
    pages: DataFrame, tree: SplitNode | bool, html_col: str = "html"
) -> DataFrame:
    """Replace ``html_col`` with a ``text`` column of main content, one block per line.

    HTML entities are decoded, and whitespace within a block is collapsed to single spaces. A
    ``<br>`` tag ends a block. HTML that is null, empty or has no main content yields an empty
    string, and malformed HTML is parsed on a best-effort basis. Other columns, nulls and duplicate
    rows are preserved, except that an existing ``text`` column is overwritten.
    """
    blocks_col = unique_column_name(pages, "blocks")
    main_blocks_sql = (
        f"filter({blocks_col}, (block, place) -> {_tree_sql(tree, blocks_col)})"
    )
    parsed = pages.withColumn(blocks_col, _extract_blocks(column(html_col))).drop(
        html_col
    )
    return parsed.withColumn(
        "text", F.array_join(F.expr(main_blocks_sql)["text"], "\n")
    ).drop(blocks_col)


def _extract_blocks(html: Column) -> Column:
    spark_type = DataType.fromDDL(f"array<{BLOCK_SCHEMA}>")
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def parse_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for chunk in arrays.slice_by_size(arrays.byte_lengths(pages), 2 * MEGABYTE):
                yield pa.array(map(text_blocks, pages[chunk].to_pylist()), arrow_type)

    return parse_pages(F.make_valid_utf8(html))


def _feature_sql(feature: tuple[str, int], blocks_col: str) -> str:
    """Build the SQL for a feature of the block at index ``place``; missing neighbours yield 0."""
    field, offset = feature
    return f"coalesce(double(get({blocks_col}, place + {offset}).{field}), 0)"


def _tree_sql(tree: SplitNode | bool, blocks_col: str) -> str:
    if isinstance(tree, bool):
        return str(tree)
    condition = f"{_feature_sql(tree.feature, blocks_col)} <= {tree.threshold!r}D"
    return f"if({condition}, {_tree_sql(tree.at_most, blocks_col)}, {_tree_sql(tree.above, blocks_col)})"


def _parse_tree(lines: Iterator[str]) -> SplitNode | bool:
    """Parse a tree from MLlib's ``toDebugString``, the only representation exposed to Python."""
    line = next(lines)
    if not (match := _SPLIT_PATTERN.fullmatch(line)):
        return line == "Predict: 1.0"
    left_child = _parse_tree(lines)
    next(lines)
    return SplitNode(
        FEATURES[int(match[1])], float(match[2]), left_child, _parse_tree(lines)
    )
