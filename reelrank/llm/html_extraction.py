"""Main-text extraction by classifying shallow features of text blocks (Kohlschütter, Fankhauser and Nejdl, 2010)."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from reelrank.functions.batches import to_list_array, to_matrix
from reelrank.functions.draws import SEED, random_bits
from reelrank.llm.decision_tree import DecisionTree
from reelrank.llm.html_blocks import page_blocks
from reelrank.llm.texts import apply_chunked_udf, split_batches_by_size, null_to_empty


def label_blocks(
    pages_df: DataFrame, html_col: str = "html", main_text_col: str = "main_text"
) -> DataFrame:
    """Split labelled pages into ``page, block, features, is_main`` rows. Main text must have one block per line."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches, "html"):
            page_ids, texts, features, labels = [], [], [], []
            for html, main_text in zip(
                chunk["html"].to_pylist(), chunk["main_text"].to_pylist()
            ):
                block_texts, block_features = page_blocks(html)
                main_blocks = {" ".join(line.split()) for line in main_text.split("\n")}
                page_ids += [zlib.crc32(html.encode())] * len(block_texts)
                texts += block_texts
                features.append(block_features)
                labels += [text in main_blocks for text in block_texts]
            columns = [
                pa.array(texts, pa.string()),
                to_list_array(np.vstack(features)),
                pa.array(labels, pa.bool_()),
            ]
            yield pa.record_batch(
                [pa.array(page_ids, pa.int64()), *columns],
                ["page", "block", "features", "is_main"],
            )

    input_df = pages_df.select(
        null_to_empty(html_col).alias("html"),
        null_to_empty(main_text_col).alias("main_text"),
    )
    return input_df.mapInArrow(
        label_batches,
        "page bigint, block string, features array<double>, is_main boolean",
    )


def fit_block_classifier(
    labelled_df: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 16,
    min_leaf: int = 8,
) -> DecisionTree:
    """Fit a decision tree on the output of ``label_blocks``, deterministically sampling up to ``max_blocks`` rows.

    Blocks from the same page are correlated, so the validation split is by page: a third of the
    pages are held out for pruning. If there are too few pages to split, the tree is not pruned.
    """
    sample_key = random_bits(SEED, "block sample", "block", "features", "is_main")
    sample_df = (
        labelled_df.dropna()
        .withColumn("draw", sample_key)
        .drop("block")
        .orderBy("draw")
        .limit(max_blocks)
    )
    if not len(table := sample_df.toArrow()):
        raise ValueError("There are no labelled blocks to learn from.")
    features = to_matrix(table["features"].combine_chunks())
    labels = table["is_main"].to_numpy()
    is_held_out = table["page"].to_numpy() % 3 == 0
    if is_held_out.all() or not is_held_out.any():
        return DecisionTree.fit(features, labels, max_depth, min_leaf)
    tree = DecisionTree.fit(
        features[~is_held_out], labels[~is_held_out], max_depth, min_leaf
    )
    return tree.pruned(features[is_held_out], labels[is_held_out])


def main_text(html: Column | str, tree: DecisionTree) -> Column:
    """Extract the blocks that ``tree`` classifies as main text, one per line in page order.

    Character references are decoded and whitespace within a block is collapsed to one space. A
    single line break counts as whitespace; two end a block. Null or empty HTML and pages without
    main text return an empty string. Malformed markup is parsed on a best-effort basis, unterminated
    tags and comments produce no text, and there is no limit on page length or nesting depth. Ties
    between candidate articles go to the first. Rows are processed independently without a shuffle,
    so duplicate rows, null ids, extra columns and empty DataFrames need no special handling.
    """

    def extract(pages: pa.Array) -> pa.Array:
        texts, features = zip(*map(page_blocks, pages.to_pylist()))
        predictions = iter(tree.predict(np.vstack(features)).tolist())
        return pa.array(
            [
                "\n".join(compress(blocks, islice(predictions, len(blocks))))
                for blocks in texts
            ],
            pa.string(),
        )

    return apply_chunked_udf(extract, pa.string(), html)
