"""Weather-label cleaning: from a raw label to its condition tokens.

A raw label such as ``"Light Thunderstorms and Rain / Windy"`` becomes the tokens
``["Thunderstorm", "Rain"]``:

1. split on every conjunction, trying them in order and using only the first one
   the label contains (``split_conjunction``);
2. in each part delete every qualifier, one after the other, case-sensitive and
   without regard to word boundaries (``strip_qualifiers``);
3. keep the text before the first ``/`` and strip Unicode white space at both
   ends (``first_segment``);
4. replace whole-token synonyms by their canonical name (``map_synonyms``).

Empty and repeated tokens are kept: they count. All steps are built-in Spark
expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conjunctions that split a compound label, tried in this order.
CONJUNCTIONS: tuple[str, ...] = (" and ", " with ")
# Intensity qualifiers deleted from every part, in this order.
QUALIFIERS: tuple[str, ...] = ("Light", "Heavy")
# Text after this separator is dropped.
SEGMENT_SEPARATOR = "/"
# Spellings that mean a thunderstorm, and the name they map to.
THUNDER_SYNONYMS: tuple[str, ...] = ("T-Storm", "Thunderstorms", "Thunder")
THUNDERSTORM = "Thunderstorm"
SYNONYMS: dict[str, str] = {s: THUNDERSTORM for s in THUNDER_SYNONYMS}

# Every character Python's str.isspace() accepts (29 of them); labels are
# stripped of these at both ends, tabs and non-breaking spaces included.
WHITESPACE: str = "".join(chr(i) for i in range(sys.maxunicode + 1) if chr(i).isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_regex(text: str) -> str:
    return "\\Q" + text + "\\E"


def is_present_label(label: Column | str) -> Column:
    """True when a label is neither null nor the empty string; a space passes."""
    c = _col(label)
    return c.isNotNull() & (c != F.lit(""))


def split_conjunction(label: Column | str, conjunctions: tuple[str, ...] = CONJUNCTIONS) -> Column:
    """Split at every occurrence of the first conjunction the label contains."""
    c = _col(label)
    out = F.array(c)
    for conj in reversed(conjunctions):
        out = F.when(F.contains(c, F.lit(conj)), F.split(c, _literal_regex(conj), -1)).otherwise(out)
    return out


def strip_qualifiers(part: Column, qualifiers: tuple[str, ...] = QUALIFIERS) -> Column:
    """Delete every occurrence of each qualifier, one qualifier after the other."""
    for q in qualifiers:
        part = F.replace(part, F.lit(q), F.lit(""))
    return part


def first_segment(part: Column, separator: str = SEGMENT_SEPARATOR, whitespace: str = WHITESPACE) -> Column:
    """Text before the first separator, stripped of white space at both ends."""
    return F.btrim(F.substring_index(part, separator, 1), F.lit(whitespace))


def map_synonyms(token: Column, synonyms: dict[str, str] = SYNONYMS) -> Column:
    """Replace a token that equals a synonym exactly by its canonical name."""
    out = token
    for spelling, canonical in synonyms.items():
        out = F.when(token == F.lit(spelling), F.lit(canonical)).otherwise(out)
    return out


def clean_part(part: Column) -> Column:
    return map_synonyms(first_segment(strip_qualifiers(part)))


def condition_tokens(label: Column | str) -> Column:
    """Array of cleaned condition tokens of a label, in order, duplicates kept."""
    return F.transform(split_conjunction(label), clean_part)


def whitespace_sql(whitespace: str = WHITESPACE) -> str:
    """The white-space set as a SQL string expression built from code points."""
    return " || ".join(f"chr({ord(ch)})" for ch in whitespace)


def tokens_sql(label: str) -> str:
    """SQL (DuckDB dialect) for the token list of a label expression."""
    ws = whitespace_sql()
    parts = (
        f"CASE WHEN contains({label}, ' and ') THEN string_split({label}, ' and ') "
        f"WHEN contains({label}, ' with ') THEN string_split({label}, ' with ') "
        f"ELSE [{label}] END"
    )
    cleaned = f"trim(split_part(replace(replace(p, 'Light', ''), 'Heavy', ''), '/', 1), {ws})"
    synonym = f"CASE WHEN {cleaned} IN ('T-Storm', 'Thunderstorms', 'Thunder') THEN 'Thunderstorm' ELSE {cleaned} END"
    return f"list_transform({parts}, lambda p: {synonym})"
