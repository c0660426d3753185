"""Input table schemas and reader for the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boomerang.errors import SchemaError
from boomerang.session import spread
from boomerang.sources.tables import Tables

SCHEMAS = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "labels": {"doc_id": "long", "quality": "int"},
    "benchmark": {"item_id": "long", "text": "string"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "long",
        "turn": "long",
        "role": "string",
        "text": "string",
    },
    "embeddings": {"vec_id": "long", "embedding": "array<double>"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `NAME.parquet` from `data_dir`, cast to its declared schema. Raises if the table or a column is missing."""
    df = spark.read.parquet(Tables(spark, data_dir).path(name))
    missing_columns = [column for column in SCHEMAS[name] if column not in df.columns]
    if missing_columns:
        raise SchemaError(
            f"Table {name} lacks the columns {', '.join(missing_columns)}."
        )
    return spread(
        df.select(
            *(
                col(column).cast(data_type)
                for column, data_type in SCHEMAS[name].items()
            )
        )
    )
