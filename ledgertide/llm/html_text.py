"""Extract the main text of web pages using shallow text features (Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is parsed into a flat array of text blocks. A decision tree classifies each block by its word count
and link density, those of its neighbours, and a few markup features. The tree is evaluated as a column
expression over the array, so extraction is a single scan without a shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from ledgertide.llm.batches import split_batches
from ledgertide.llm.html_blocks import BLOCKS_TYPE, extract_text_blocks
from ledgertide.llm.words import text_or_empty

_SEPARATOR = "\n\n"
_SHALLOW_FEATURES = ("words", "link_density")
_MARKUP_FEATURES = (
    "is_heading",
    "is_paragraph",
    "in_furniture",
    "in_article",
    "container_share",
)
_NEIGHBOUR_OFFSETS = {"previous": -1, "next": 1}
FEATURES = (
    *_MARKUP_FEATURES,
    *_SHALLOW_FEATURES,
    *(f"{side}_{name}" for side in _NEIGHBOUR_OFFSETS for name in _SHALLOW_FEATURES),
)


class Split(NamedTuple):
    """A decision tree node. Each child is another split or a boolean leaf, where True means main text."""

    feature: str
    threshold: float
    up_to: "Split | bool"
    above: "Split | bool"


def train_block_tree(
    labelled: DataFrame, max_pages: int = 2000, max_depth: int = 9
) -> Split | bool:
    """Fit a decision tree on at most `max_pages` rows of `labelled` (html, main_text), sampled by hash.

    `main_text` holds the expected blocks in the output format of `extract_main_text`.
    """
    pages = _with_blocks(
        labelled.select("main_text", "html")
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )

    def build_example(block: Column, index: Column) -> Column:
        is_main = F.array_contains(
            F.split(text_or_empty("main_text"), _SEPARATOR), block["text"]
        )
        features = _block_features(block, index)
        values = F.array(*(features[name].cast("double") for name in FEATURES))
        return F.struct(is_main.cast("double").alias("label"), values.alias("features"))

    examples = pages.select(F.inline(F.transform("blocks", build_example)))
    examples = examples.withColumn("features", array_to_vector("features")).cache()
    try:
        model = DecisionTreeClassifier(
            maxDepth=max_depth, maxBins=128, minInstancesPerNode=3, seed=0
        ).fit(examples)
    finally:
        examples.unpersist()
    return _parse_tree(iter(model.toDebugString.splitlines()[1:]))


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Return page_id, url and the main `text` selected by `tree` for each row of `pages` (page_id, url, html).

    Blocks keep their order and are joined by a blank line. Null or empty pages, and pages without main text,
    produce an empty string. Long pages are not truncated, and malformed HTML is parsed best-effort. Null ids,
    null urls and duplicate rows pass through. Other columns are ignored, and empty input gives empty output.
    """
    main_blocks = F.filter(
        "blocks", lambda block, index: _predict(tree, _block_features(block, index))
    )
    parsed_pages = _with_blocks(pages.select("page_id", "url", "html"))
    return parsed_pages.select(
        "page_id", "url", F.array_join(main_blocks["text"], _SEPARATOR).alias("text")
    )


def _with_blocks(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with its parsed `blocks`."""
    blocks_type = DataType.fromDDL(BLOCKS_TYPE)
    arrow_type = to_arrow_type(blocks_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            blocks = pa.array(
                [extract_text_blocks(html) for html in batch["html"].to_pylist()],
                arrow_type,
            )
            yield batch.drop_columns("html").append_column("blocks", blocks)

    schema = StructType(
        [*pages.drop("html").schema, StructField("blocks", blocks_type)]
    )
    return pages.withColumn("html", text_or_empty("html")).mapInArrow(
        parse_batches, schema
    )


def _block_features(block: Column, index: Column) -> dict[str, Column]:
    """Return a block's feature columns. Neighbour features default to 0 at the page boundaries."""
    return {name: block[name] for name in (*_MARKUP_FEATURES, *_SHALLOW_FEATURES)} | {
        f"{side}_{name}": F.coalesce(F.get("blocks", index + offset)[name], F.lit(0))
        for side, offset in _NEIGHBOUR_OFFSETS.items()
        for name in _SHALLOW_FEATURES
    }


def _predict(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    condition = features[tree.feature] <= tree.threshold
    return F.when(condition, _predict(tree.up_to, features)).otherwise(
        _predict(tree.above, features)
    )


def _parse_tree(lines: Iterator[str]) -> Split | bool:
    """Parse `toDebugString`, PySpark's only view of a fitted tree: `If (feature 3 <= 0.5)`, left, `Else ...`, right."""
    line = next(lines)
    if not (condition := re.search(r"feature (\d+) <= (\S+)\)", line)):
        return float(line.split()[-1]) == 1
    left_child = _parse_tree(lines)
    next(lines)
    return Split(
        FEATURES[int(condition[1])], float(condition[2]), left_child, _parse_tree(lines)
    )
