"""Case folding and Unicode normalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def normalize_nfkd(text: Column) -> Column:
    """Normalize text to Unicode NFKD using the ICU library bundled with Spark. ASCII text skips the ICU call."""
    nfkd = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(True)
    )
    return F.when(F.octet_length(text) > F.length(text), nfkd).otherwise(text)


def standardize_text(text: Column) -> Column:
    """Apply NFKD normalization and keep only letters and numbers, removing accents, whitespace and punctuation."""
    return F.regexp_replace(normalize_nfkd(text), r"[^\p{L}\p{N}]+", "")
