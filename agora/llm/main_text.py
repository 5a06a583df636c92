"""The main text of web pages: a recurrent labeller picks the blocks, which are then joined."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from agora.llm.block_labeller import BlockLabeller, block_vector
from agora.llm.corpus import read_corpus
from agora.llm.html_blocks import leaf_blocks
from agora.llm.page_layouts import made_page, made_words

#: Made-up pages that the labeller is trained on.
LAYOUTS = 1200
#: Pages labelled together.
TOGETHER = 256


def trained_labeller(layouts: int = LAYOUTS) -> BlockLabeller:
    """A labeller trained on made-up layouts alone: the same for every corpus."""
    rng = np.random.default_rng(7)
    words = made_words(rng)
    made = [made_page(rng, words) for _ in range(layouts)]
    pages = [np.array([block_vector(b) for b in leaf_blocks(html)]) for html, _ in made]
    labeller = BlockLabeller()
    labeller.train(pages, [np.array(labels, np.float32) for _, labels in made])
    return labeller


def main_texts(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row of ``pages``; a null html, or one without main text, gives an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                blocks = [leaf_blocks(html or "") for html in part["html"].to_pylist()]
                scores = shared.value.scores([np.array([block_vector(b) for b in page]) for page in blocks])
                texts = [" ".join(b.text for b, s in zip(page, own) if s > 0) for page, own in zip(blocks, scores)]
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"]
                )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def main_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read_corpus(spark, root, "pages"), trained_labeller())
