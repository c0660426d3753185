"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, mask PII and pack.

Each stage consumes the previous stage's full output, and all but the last preserve their input columns.
The first stage drops null and empty texts, and the second drops duplicate rows. Null or duplicate ids, nulls in
other columns, and extra columns of any name pass through. Very long texts are never truncated, and only the
last stage splits them into chunks. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from boomerang.llm.decontamination import drop_contaminated
from boomerang.llm.frames import stage, pack_row
from boomerang.llm.jobs import TOKENIZER
from boomerang.llm.packing import pack_pieces
from boomerang.llm.personal_data import find_personal_data
from boomerang.llm.quality_rules import drop_low_quality_documents
from boomerang.llm.simhash import drop_near_duplicates
from boomerang.llm.tables import read_table
from boomerang.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outside the perplexity range for their language."""
    return drop_low_quality_documents(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the benchmark table under `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if the column exists."""
    redacted_text = col("redacted_text")
    masked_row = col("row").withField("text", redacted_text)
    if "n_chars" in docs.columns:
        masked_row = masked_row.withField(
            "n_chars", length(redacted_text).cast(docs.schema["n_chars"].dataType)
        )
    return (
        find_personal_data(docs.select("text", pack_row()))
        .select(masked_row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk with its token ids and position in a 2,048-token sequence."""
    return pack_pieces(tokenize_into_pieces(docs, resolve_tokenizer_path(TOKENIZER)))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage_fn) = STAGES
    for _, stage_fn in cleaning_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return final_stage_fn(spark, docs, sf_dir)
