"""Text expressions. Only U+0020 counts as a space; tabs and ideographic spaces are treated as ordinary characters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# XML entities for special characters. The ampersand must be replaced first.
XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#x0D;"}


def unpadded(name: str) -> Column:
    """Trim trailing spaces, preserving the column name. Fixed-width codes arrive with inconsistent padding."""
    return F.rtrim(name).alias(name)


def has_text(text: Column | str) -> Column:
    """Return whether the text contains a non-space character. Never null."""
    return F.coalesce(F.rtrim(text) != "", F.lit(False))


def xml_escape(text: Column) -> Column:
    """Escape text for use inside an XML element."""
    for character, entity in XML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def sanitize_label(label: Column | str) -> Column:
    """Sanitize a label for use in a column name, replacing each run of punctuation or spaces with an underscore."""
    return F.regexp_replace(label, r"[^\p{L}\p{N}_]+", "_")


def choice_column_name(question: Column | str, label: Column | str) -> Column:
    """Build the matrix column name for a choice, e.g. ``q1_old_referral`` from ``q1`` and ``(old) referral``."""
    return F.replace(
        F.concat(question, F.lit("_"), sanitize_label(label)), F.lit("__"), F.lit("_")
    )


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into lowercase words. Chinese has no spaces, so it yields bigrams or isolated characters."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}&&[^\p{IsHan}]]{2,})"))
    han_ngrams = F.regexp_extract_all(
        text, F.lit(r"(?=(\p{IsHan}{2}|(?<!\p{IsHan})\p{IsHan}))")
    )
    return F.concat(words, han_ngrams)
