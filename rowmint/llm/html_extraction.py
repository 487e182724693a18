"""Main-text extraction: a decision tree classifies each text block of a page as content or boilerplate."""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.llm.decision_tree import Tree, fit_tree
from rowmint.llm.frames import bounded_sample, clean_text
from rowmint.llm.html_blocks import FEATURES, text_blocks
from rowmint.llm.words import slice_batches, lengths_to_offsets


def train_block_classifier(
    labelled: DataFrame, max_pages: int = 1000, max_depth: int = 12, min_leaf: int = 3
) -> Tree:
    """Fit a decision tree on labelled pages with columns `html` and `text` (one line per content block).

    Trains on the `max_pages` pages with the lowest hash. Nulls are treated as empty strings. If there are no
    training blocks, the classifier keeps every block.
    """
    pages = labelled.select(clean_text("html"), clean_text("text"))
    features = [np.zeros((0, len(FEATURES)))]
    labels = []
    for html, text in bounded_sample(pages, max_pages, "html", "text").collect():
        blocks, block_features = text_blocks(html)
        content_lines = {" ".join(line.split()) for line in text.split("\n")}
        features.append(block_features)
        labels += [block in content_lines for block in blocks]
    return fit_tree(
        np.concatenate(features), np.array(labels, bool), max_depth, min_leaf
    )


def extract_main_text(pages: DataFrame, classifier: Tree) -> DataFrame:
    """Return `page_id`, `url` and `text` for each row, where `text` has one line per content block in the full `html`.

    Block-level tags and `<br>` delimit blocks. Character references are decoded, and whitespace within a block,
    including non-breaking spaces, is collapsed to one space. Scripts, styles and hidden elements are always excluded.
    Null or empty HTML, or a page with no content blocks, yields an empty string. Null and duplicate ids and URLs are
    passed through. Empty input returns no rows, and other columns are ignored. No shuffle is required.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            page_blocks, features = zip(*map(text_blocks, batch["html"].to_pylist()))
            keep_masks = np.split(
                classifier.predict(np.concatenate(features)),
                lengths_to_offsets(list(map(len, page_blocks)))[1:-1],
            )
            texts = [
                "\n".join(compress(blocks, mask))
                for blocks, mask in zip(page_blocks, keep_masks)
            ]
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
            )

    source = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), clean_text("html")
    )
    return source.mapInArrow(extract_partition, "page_id long, url string, text string")
