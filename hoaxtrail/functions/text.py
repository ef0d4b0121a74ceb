"""Text helpers: punctuation stripping, word splitting and URL building."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation marks, then the curly single quotes. Headlines and
# post texts lose these characters before they are compared, so "Anti-vax"
# becomes "Antivax" and "mayor's" becomes "mayors".
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CURLY_SINGLE_QUOTES = "‘’"
STRIPPED_MARKS = ASCII_PUNCTUATION + CURLY_SINGLE_QUOTES

# A word is a run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def strip_punctuation(text: Column) -> Column:
    """Delete the ASCII punctuation marks and curly single quotes.

    Case, white space, curly double quotes and dashes are kept.
    """
    return F.translate(text, STRIPPED_MARKS, "")


def words(text: Column) -> Column:
    """The words of a text: strip punctuation, lower-case, keep letter-digit runs.

    Returns ``array<string>``; an empty array for a text without words.
    """
    return F.regexp_extract_all(F.lower(strip_punctuation(text)), F.lit(WORD_PATTERN), 0)


def distinct_words(text: Column) -> Column:
    return F.array_distinct(words(text))


def search_url(term: Column, base: str) -> Column:
    """Fact-check site search URL for a term, the term encoded as a form value."""
    return F.concat(F.lit(base), F.lit("?s="), F.url_encode(term), F.lit("&category=facts"))


def url_host(address: Column) -> Column:
    """Lower-cased host of a URL: the text after ``://`` up to ``/ ? #`` or ``:``."""
    return F.lower(F.regexp_extract(address, r"://([^/?#:]*)", 1))
