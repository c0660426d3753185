"""Whitespace trimming and text tokenisation."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, regexp_extract_all

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Matches ASCII words between Unicode word boundaries: "don't" is one token; "café" and "ref_7" do not match.
WORD_PATTERN = r"(?U)\b[a-z0-9']+\b"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` only removes plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase words, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
