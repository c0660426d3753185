"""Filter out documents that are too short, too repetitive, or outside their language's perplexity bands.

Garbled or wrong-language text has higher perplexity than normal prose, and templated text has lower perplexity.
Both per-byte and per-word bands are used, since predictable filler can pass the first but not the second.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from boomerang.llm.frames import (
    DOCUMENT_KEY,
    language,
    stage,
    text_udf,
    unpack_row,
    pack_row,
    anti_join_keys,
)
from boomerang.llm.kneser_ney import KneserNeyModel, fit_kneser_ney
from boomerang.llm.text_stats import STATISTICS, text_statistics
from boomerang.operators.joins import lookup

UNITS = ("byte", "word")
# Bin width for difficulty values, which limits each language's histogram to a few thousand rows.
DIFFICULTY_BIN_WIDTH = 0.001
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    A text's difficulty is the logarithm of its log-perplexity. A band extends `deviations` robust standard
    deviations on each side of the language's median difficulty. Near-duplicates of one text can dominate a
    language and shrink its deviation, so a band extends at least `min_above` above the median, per byte and per
    word. They also get low perplexity without being low quality, so it extends at least `min_below` below.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    deviations: float = 4.0
    min_above: tuple[float, float] = (0.05, 0.12)
    min_below: float = 0.35


def measure_documents(
    docs: DataFrame,
    model: KneserNeyModel,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Materialize each text's `lang`, `n_bytes`, `perplexity` and `STATISTICS`, with the `carry` columns as `row`."""
    stats_udf = text_udf(
        partial(text_statistics, repeat_window=rules.repeat_window),
        ", ".join(f"{name} long" for name in STATISTICS),
    )
    texts = docs.select(
        struct(*carry).alias("carried"), "text", language().alias("lang")
    )
    metrics = model.score(texts).withColumn("counts", stats_udf("text"))
    n_bytes = "nvl(octet_length(text), 0) AS n_bytes"
    return stage(
        metrics.selectExpr("carried AS row", "lang", n_bytes, "perplexity", "counts.*")
    )


def fit_perplexity_bands(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per `lang` with a band for each of the `UNITS`, fitted on all rows from `measure_documents`.

    A band has a `center`, margins `above` and `below`, and the typical word count (`typical_words`). Exact
    duplicates are counted once so that they cannot skew the band.
    """
    texts = metrics.select("lang", "n_words", _difficulty_by_unit().alias("values"))
    values = texts.distinct().select(
        "lang", "n_words", posexplode("values").alias("unit", "value")
    )
    histogram = values.groupBy(
        "lang",
        "unit",
        (F.round(col("value") / DIFFICULTY_BIN_WIDTH) * DIFFICULTY_BIN_WIDTH).alias(
            "value"
        ),
    ).agg(count("*").alias("n_texts"), F.sum(log1p("n_words")).alias("log_words"))
    window = Window.partitionBy("lang", "unit")
    running_count = F.sum("n_texts").over(window.orderBy("value"))
    cdf = histogram.withColumn("share", running_count / F.sum("n_texts").over(window))
    q1, median, q3 = (
        F.min(when(col("share") >= quantile, col("value")))
        for quantile in (0.25, 0.5, 0.75)
    )
    margin = greatest(
        rules.deviations * (q3 - q1) / NORMAL_IQR,
        get(lit(list(rules.min_above)), "unit"),
    )
    band = struct(
        median.alias("center"),
        margin.alias("above"),
        greatest(margin, lit(rules.min_below)).alias("below"),
        exp(F.sum("log_words") / F.sum("n_texts")).alias("typical_words"),
    )
    bands = cdf.groupBy("lang", "unit").agg(band.alias("band"))
    by_unit = (
        expr(f"max(if(unit = {index}, band, NULL)) AS {unit}")
        for index, unit in enumerate(UNITS)
    )
    return stage(bands.groupBy("lang").agg(*by_unit))


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
    bands: DataFrame | None = None,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Evaluate each full `text` against the rules for its `lang`. The model and bands are fitted on `docs` by default.

    Adds the per-byte `perplexity`; `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`;
    `base_failed` for too few words or too many repeated words; `band`, which is above, below or within; and
    `kept`. Perplexity is noisy for short texts, so their bands are widened by the square root of the ratio of
    typical to actual length. Each text is scored once. Its metrics are materialized with the `carry` columns, so
    omit the text from `carry` if it is not needed downstream.

    Null text is treated as empty and fails. A null language forms its own group, and a language without bands has
    no perplexity limits. Thresholds are inclusive. Duplicate rows and duplicate or null ids are evaluated
    independently, and empty input returns an empty result. Output columns replace input columns of the same name.
    """
    metrics = measure_documents(docs, model or fit_kneser_ney(docs), rules, carry)
    rows = lookup(
        metrics,
        fit_perplexity_bands(metrics, rules) if bands is None else bands,
        "lang",
    )

    distances = [
        _band_distance(_difficulty_by_unit()[index], col(unit))
        for index, unit in enumerate(UNITS)
    ]
    band = (
        when(greatest(*distances) > 1, "above")
        .when(least(*distances) < -1, "below")
        .otherwise("within")
    )
    base_failed = expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    results = (
        base_failed.alias("base_failed"),
        band.alias("band"),
        (~base_failed & (band == "within")).alias("kept"),
    )
    return unpack_row(rows, "perplexity", *STATISTICS, *results)


def drop_low_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with all columns unchanged. No text is materialized.

    Null, empty and long texts, duplicate rows and ids, and empty input are handled as in `apply_quality_rules`.
    """
    key_columns = xxhash64("doc_id").alias("id"), xxhash64(language(), "text").alias(
        "variant"
    )
    rows = docs.select(*key_columns, "text", "lang", pack_row())
    rejected_keys = (
        apply_quality_rules(rows, rules, carry=DOCUMENT_KEY)
        .filter("NOT kept")
        .select(DOCUMENT_KEY)
    )
    return anti_join_keys(rows, stage(rejected_keys.distinct())).select("row.*")


def _band_distance(difficulty: Column, band: Column) -> Column:
    """Return the signed distance from the band's center, scaled so that 1 and -1 are the length-adjusted bounds."""
    margin = when(difficulty > band.center, band.above).otherwise(band.below)
    length_factor = sqrt(greatest(band.typical_words / (col("n_words") + 1), lit(1)))
    return (difficulty - band.center) / (margin * length_factor)


def _difficulty_by_unit() -> Column:
    """Return a text's difficulty for each of the `UNITS`. End-of-text counts as one extra byte and word."""
    per_byte = log(greatest(log("perplexity"), lit(1e-9)))
    bytes_per_word = (col("n_bytes") + 1) / (col("n_words") + 1)
    return array(per_byte, per_byte + log(bytes_per_word))
