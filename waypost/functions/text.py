"""Unicode-aware text expressions. These avoid Java's shorthand character classes, which are ASCII-only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"
WORD_CHARACTERS = r"\p{L}\p{N}_"
NON_WORD = f"[^{WORD_CHARACTERS}]"
UNCASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace; ``F.trim`` removes plain spaces only."""
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def title_case(text: Column | str) -> Column:
    """Title-case text with every uncased character as a word boundary: "d'orv-kel 3rd" becomes "D'Orv-Kel 3Rd".

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted after each
    uncased character and removed afterwards.
    """
    spaced = F.regexp_replace(text, f"({UNCASED})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), f"({UNCASED}) ", "$1")


def split_words(text: Column | str) -> Column:
    """Tokenise into lowercase runs of letters, digits and underscores. Adjacent separators give empty tokens.

    Separators are replaced with spaces first because ``split`` recompiles multi-character patterns for every row.
    """
    return F.split(F.regexp_replace(F.lower(text), f"[^ {WORD_CHARACTERS}]", " "), " ")


def mark_word_boundaries(text: Column | str) -> Column:
    """Lowercase ``text`` and insert markers where a word may start (A) and end (Z).

    One marked string contains another if and only if the phrase occurs with no word character on
    either side. This allows whole-word matching with ``contains`` instead of compiling a regex
    for each row. The markers are uppercase, so they cannot collide with the lowercased text.
    """
    return F.concat(
        F.lit("A"), F.regexp_replace(F.lower(text), f"({NON_WORD})", "Z$1A"), F.lit("Z")
    )


def normalised_match_key(text: Column | str) -> Column:
    """Build a match key of lowercased letters and decimal digits, ignoring case, whitespace and punctuation."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", "")


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))
