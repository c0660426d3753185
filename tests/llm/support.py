"""Helpers for building small test corpora. All text is synthetic."""

import random
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "ka ki ku ta ti tu sa si na ni ma mi ra ri".split(),
    "south": "bló cel dor fé gol lé mor pon vé zol".split(),
    "east": "да же ли мо не по ро сту че шо".split(),
}

# Names that the operators use for internal temporary columns.
CONFLICTING_COLUMNS = (
    "id variant row count start end anchor block words tokens seed position window salt sum counts part rank "
    "label features first leader root site byte word hash _salt"
).split() + ["with.dot"]


def generate_prose(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate sentences of random words in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def generate_gibberish(n_words: int) -> str:
    """Generate high-perplexity text from words of random letters."""
    rng = random.Random(0)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return (id, text) pairs covering nulls, blanks, very long texts, duplicate rows and ids, and extreme ids."""
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "x",
        "é\xa0ß\u2003🙂 \x00 \x1c",
        generate_prose(901, 20_000),
        "y" * 70_000,
    ]
    duplicate_row = (first_id + 50, generate_prose(9020, 90))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 51, generate_prose(9030, 90)),
        (first_id + 51, generate_prose(9040, 90)),
        (None, generate_prose(9050, 90)),
        (None, None),
        (-(2**63), generate_prose(9060, 30)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], lang: str | None = "north"
) -> DataFrame:
    """Build a three-partition DataFrame from (id, text[, lang]) tuples and add all conflicting columns."""
    records = [dict(zip(("doc_id", "text", "lang"), (*row, lang))) for row in rows]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, with its own name as the value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def checked_rows(result_df: DataFrame, input_rows: Sequence) -> list[dict]:
    """Collect the result, asserting an unchanged row count, unique column names and intact conflicting columns."""
    result_rows = result_df.toArrow().to_pylist()
    assert len(result_rows) == len(input_rows) and len(set(result_df.columns)) == len(
        result_df.columns
    )
    assert all(row[name] == name for row in result_rows for name in CONFLICTING_COLUMNS)
    return result_rows


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
