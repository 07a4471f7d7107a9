"""Column expressions for cleaning and tokenizing titles and other free text.

Keyword rules: delete digits and punctuation (nothing is put in their place, so ``Iron-Night`` becomes
``IronNight``), split on runs of Unicode white space, lower-case each piece with the Unicode default
rules, and drop empty pieces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from text before tokenizing: the ten ASCII digits, every ASCII punctuation mark
# except backslash, and fifteen typographic and CJK marks (quotes, ellipsis, star, ideographic comma
# and full stop, angle and lenticular brackets, full-width exclamation, comma and question marks).
DELETED_DIGITS = "0123456789"
DELETED_ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"
DELETED_MARKS = "‘’“”…★、。《》【】！，？"


def _char_class(chars: str) -> str:
    """A regex class matching a run of any of ``chars``, written as code-point escapes, with runs
    of consecutive code points merged into ranges (fewer tests per character)."""
    points = sorted({ord(c) for c in chars})
    parts = []
    start = prev = points[0]
    for p in points[1:] + [None]:
        if p is not None and p == prev + 1:
            prev = p
            continue
        parts.append(f"\\x{{{start:X}}}" if start == prev else f"\\x{{{start:X}}}-\\x{{{prev:X}}}")
        if p is not None:
            start = prev = p
    return "[" + "".join(parts) + "]+"


# The same characters as a regex class (used by SQL engines without a translate-to-nothing).
DELETED_PATTERN = _char_class(DELETED_DIGITS + DELETED_ASCII_PUNCTUATION + DELETED_MARKS)

# Runs of Unicode white space: ASCII blanks plus no-break, ideographic and the other Unicode spaces.
WHITESPACE_PATTERN = r"(?U)\s+"


DELETED_CHARACTERS = DELETED_DIGITS + DELETED_ASCII_PUNCTUATION + DELETED_MARKS


def strip_punctuation(text: Column | str) -> Column:
    """``text`` with every digit and deleted punctuation mark removed; null stays null.

    ``translate`` with an empty replacement deletes each listed character by a table lookup, which
    is cheaper on long texts than a regular expression.
    """
    return F.translate(_col(text), DELETED_CHARACTERS, "")


def tokenize(text: Column | str) -> Column:
    """Lower-case words of ``text`` split on Unicode white space, empty pieces dropped.

    Title order and repeats are kept. Null text gives null; wrap in ``coalesce`` for an empty list.
    """
    return F.array_remove(F.split(F.lower(_col(text)), WHITESPACE_PATTERN), "")


def keyword_tokens(text: Column | str) -> Column:
    """The cleaned, lower-cased tokens of ``text``, before stop words are removed."""
    return tokenize(strip_punctuation(text))


def split_keep_empty(text: Column | str, separator: str) -> Column:
    """Split ``text`` on the literal ``separator``, keeping empty elements (also trailing ones)."""
    return F.split(_col(text), _quote(separator), -1)


def is_blank(text: Column | str) -> Column:
    """True when ``text`` is empty or only Unicode white space (false for null)."""
    return _col(text).rlike(r"^(?U)\s*$")


def _quote(literal: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in literal)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
