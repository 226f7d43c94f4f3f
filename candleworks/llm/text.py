"""Column expressions for words and whitespace."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_count, sha2, translate, unhex

# ASCII whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(" \t\n\v\f\r"))


def word_count(text: Column | str) -> Column:
    """Count the whitespace-delimited words in the text."""
    return regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))
