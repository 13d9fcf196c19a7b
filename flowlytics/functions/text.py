"""String cleaning for manually entered values and text messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers written by spreadsheets and statistics packages.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters that break simple CSV readers: quotes, delimiters, the en dash and the ellipsis.
# Answers can also contain the return symbol and the hammer and sickle symbol.
MESSAGE_NOISE_CHARS = "\"';,–…"
STEP_NOISE_CHARS = MESSAGE_NOISE_CHARS + "⏎☭"


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Never null, so it is safe to negate."""
    return F.isnotnull(text) & (F.octet_length(text) > 0)


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; Spark's ``trim`` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_cell(text: Column) -> Column:
    """Trim a CSV cell, returning '' for null or an unpadded missing-value marker."""
    return F.when(~text.isin(*MISSING_MARKERS), strip(text)).otherwise("")


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text, including any trailing newline, matches a regex."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def scrub_text(text: Column | str, noise: str = MESSAGE_NOISE_CHARS) -> Column:
    """Remove the ``noise`` characters, then CRLF sequences. A standalone CR or LF is preserved."""
    noise_pattern = (
        "[" + "".join(rf"\x{{{ord(character):x}}}" for character in noise) + "]"
    )
    return F.replace(F.regexp_replace(text, noise_pattern, ""), F.lit("\r\n"))


def to_printable_ascii(text: Column | str) -> Column:
    """Replace each code point outside 32..126 with one space; null becomes ''."""
    return F.regexp_replace(empty_if_null(text), "[^ -~]", " ")


def fold_accents(text: Column | str) -> Column:
    """Convert acute vowels and ñ of either case to lowercase ASCII; remove $ and ª."""
    return F.translate(text, "áéíóúñÁÉÍÓÚÑ$ª", "aeiounaeioun")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
