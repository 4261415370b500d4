"""Text normalisation."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.sql_text import ident, sql_string

# Texts that mean "no value" in the uploaded shards: the empty string, the
# word NULL and the MySQL-style escape \N.
NULL_MARKERS = ("", "NULL", "\\N")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_marker_sql(name: str) -> str:
    """Spark SQL text of `null_if_marker` for a column name."""
    markers = ", ".join(sql_string(m) for m in NULL_MARKERS)
    col = ident(name)
    return f"CASE WHEN {col} IN ({markers}) THEN CAST(NULL AS STRING) ELSE {col} END"


def null_if_marker(name: str) -> Column:
    """NULL for '', 'NULL' and '\\N'; any other text unchanged, byte for byte."""
    return F.expr(null_if_marker_sql(name))


@lru_cache(maxsize=1)
def _precomposed_to_base() -> tuple[str, str]:
    """Every precomposed character whose canonical decomposition (NFD) is one
    base character followed by combining marks, paired with that base.

    Derived from the Unicode database of the running Python, so the pairs
    follow the standard rather than a hand-kept list.
    """
    sources, targets = [], []
    for code in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= code <= 0xDFFF:
            continue
        ch = chr(code)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(c for c in nfd if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            sources.append(ch)
            targets.append(base)
    return "".join(sources), "".join(targets)


# Korean syllables are numbered by leading consonant, vowel and optional final
# consonant (19 x 21 x 28 from U+AC00); these are the letters of each kind.
LEADS = "".join(map(chr, range(0x1100, 0x1113)))
VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
FINALS = "".join(map(chr, range(0x11A8, 0x11C3)))


def _split_syllables(text: Column) -> Column:
    """Korean syllables as their letters; other characters unchanged."""

    def letters(char: Column) -> Column:
        number = F.ascii(char) - 0xAC00
        lead = F.substring(F.lit(LEADS), (F.floor(number / 588) + 1).cast("int"), F.lit(1))
        vowel = F.substring(F.lit(VOWELS), (F.floor(number % 588 / 28) + 1).cast("int"), F.lit(1))
        final = F.when(number % 28 > 0, F.substring(F.lit(FINALS), number % 28, F.lit(1))).otherwise("")
        return F.when(char.between("\uac00", "\ud7a3"), F.concat(lead, vowel, final)).otherwise(char)

    chars = F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    return F.when(text.rlike("[\uac00-\ud7a3]"), F.array_join(F.transform(chars, letters), "")).otherwise(text)


def accent_fold(c: Column | str) -> Column:
    """Text after canonical decomposition, removal of combining marks and
    lowercasing; surrounding white space is kept.

    Runs as JVM expressions: precomposed letters are mapped to their base
    letter with one `translate`, Korean syllables are split into their letters,
    then any free-standing combining mark (text that arrived already decomposed)
    is removed by a regular expression.  ASCII text, one byte a character, has
    none of these and is only lowercased.
    """
    text = _col(c)
    sources, targets = _precomposed_to_base()
    folded = F.regexp_replace(_split_syllables(F.translate(text, sources, targets)), r"\p{M}", "")
    return F.lower(F.when(F.octet_length(text) == F.char_length(text), text).otherwise(folded))
