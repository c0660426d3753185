"""Corpus-wide n-gram counts per language."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomerang.llm import arrays
from boomerang.llm.frames import map_batches, stage

# Bytes of text counted per chunk, before Spark sums the partial counts within and across tasks.
COUNT_CHUNK_BYTES = 1 << 21


def count_ngrams(
    docs: DataFrame, ngram_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the `count` per `lang` and `gram`. `ngram_fn` returns all n-grams of a text batch as 64-bit integers."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in arrays.chunk_slices(texts, COUNT_CHUNK_BYTES):
                    ngrams, counts = np.unique(
                        ngram_fn(texts[chunk]).view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    partial_counts = map_batches(
        docs.select("lang", "text"), count_batches, "lang string, gram long, count long"
    )
    return stage(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
