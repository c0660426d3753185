"""Jobs that run each operator on a full table with production settings, returning digests instead of raw text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from boomerang.functions.literals import literal
from boomerang.llm.conversation_repair import repair_conversations, repair_report
from boomerang.llm.decontamination import find_contamination
from boomerang.llm.language_id import fit_language_filters, identify_languages
from boomerang.llm.minhash import MinHashScheme
from boomerang.llm.minhash_dedup import minhash_groups
from boomerang.llm.packing import pack_pieces
from boomerang.llm.personal_data import DETECTORS, find_personal_data
from boomerang.llm.quality_ranker import classify_quality, fit_quality_model
from boomerang.llm.quality_rules import apply_quality_rules
from boomerang.llm.simhash import near_duplicate_groups
from boomerang.llm.substring_dedup import remove_repeated_passages
from boomerang.llm.suffix_dedup import remove_repeated_bytes
from boomerang.llm.tables import read_table
from boomerang.llm.text_stats import STATISTICS
from boomerang.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from boomerang.llm.url_filter import Rule, filter_urls, label_page_quality
from boomerang.llm.whitening import fit_whitening, is_usable, whiten

TOKENIZER = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and summarize each document's remaining text."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the URL rules, falling back to host reputation.

    Pages are unlabeled, so their labels are predicted by a quality ranker trained on the labeled documents.
    """
    pages, docs, labels = (
        read_table(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    page_labels = label_page_quality(pages, *fit_quality_model(docs, labels))
    return filter_urls(pages.select("page_id", "url"), page_labels, URL_RULES).drop(
        "url"
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain 13 consecutive words of a benchmark item, allowing up to two substitutions."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(docs, benchmark, list_items=False)
    return contamination.select(
        "doc_id", "contaminated", "first_item_id", "n_overlap_tokens", "longest_match"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicated 400-byte substrings and summarize each document's remaining text.

    Duplicated passages of more than 50 words are also counted, even if they are below the byte threshold for removal.
    """
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), report_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "n_repeated_words",
        "n_removed > 0 OR n_repeated_words > 0 AS has_repeat",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels for evaluation."""
    is_held_out = _in_fold(0, of=5)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = classify_quality(
        read_table(spark, data_dir, "documents"), train_labels, QUALITY_THRESHOLD
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated PII matches by kind and list all PII spans, including obfuscated ones."""
    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    plain_spans = "filter(spans, span -> NOT span.disguised)"
    span_list_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return detections.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({plain_spans}, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in DETECTORS
        ),
        f"sha2({span_list_template.format(plain_spans)}, 256) AS base_sha256",
        f"{span_list_template.format('spans')} AS spans",
        "bigint(size(spans)) AS n_spans",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training to evaluate accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the length, repetition and per-language perplexity rules."""
    evaluated = apply_quality_rules(
        read_table(spark, data_dir, "documents"), carry=["doc_id"]
    )
    return evaluated.select(
        "doc_id", *STATISTICS, "base_failed", "kept", "perplexity", "band"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash over 4-word shingles, linking pairs with Hamming distance at most 4."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's validation errors, its minimum-cost repair edits, and a digest of the result."""
    return repair_report(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by MinHash over 4-word shingles, linking pairs with Jaccard similarity at least 0.8."""
    return minhash_groups(
        read_table(spark, data_dir, "documents"), MinHashScheme(shingle_words=4)
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings in steps of 1/256 and return their whitened coordinates on the top four components.

    `deviation` is a vector's squared distance from the mean, scaled by the square of the distinct vector count `n`.
    It is exact, or null on 64-bit overflow. Vectors that cannot be whitened are dropped.
    """
    valid_embeddings = read_table(spark, data_dir, "embeddings").filter(is_usable())
    vectors = valid_embeddings.selectExpr(
        "vec_id", "transform(embedding, entry -> floor(256 * entry)) AS embedding"
    )
    model = fit_whitening(vectors, n_components=4)

    def center_and_scale(value: Column, dim_sum: Column) -> Column:
        return try_subtract(
            try_multiply(value, lit(model.count)), dim_sum.try_cast("long")
        )

    centered = zip_with(
        "embedding", literal(model.sums.tolist(), "array<double>"), center_and_scale
    )
    deviation = aggregate(
        centered, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    whitened = whiten(vectors, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(literal(model.explained.tolist(), "array<double>"), "place").alias(
            "explained"
        ),
        lit(model.identity_error()).alias("identity_error"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to the given fold out of `of` folds. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
