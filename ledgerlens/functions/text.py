"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line, no-break
# space, ogham space, en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE_CODES = (tuple(range(0x09, 0x0E)) + (0x20, 0x85, 0xA0, 0x1680) + tuple(range(0x2000, 0x200B))
                     + (0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
WHITE_SPACE = "".join(chr(c) for c in WHITE_SPACE_CODES)

# Characters a reply may use for markdown emphasis or code; removed from displayed text.
MARKDOWN_MARKS = "`*_"


def trim_ws(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (plain ``trim`` keeps tabs and line breaks).

    The native character-set trim is several times cheaper per value than a regular
    expression, and its generated code stays small, which keeps wide projections (fourteen
    text columns of the order export) within what the JIT compiles."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def trim_or_null(c: Column | str) -> Column:
    """Trimmed text, or null when nothing is left."""
    return blank_to_null(trim_ws(c))


def strip_markdown(c: Column, escape_dollars: bool = False) -> Column:
    """Delete every backtick, asterisk and underscore; optionally escape ``$`` for renderers
    that read a pair of dollar signs as math."""
    out = F.translate(c, MARKDOWN_MARKS, "")
    if escape_dollars:
        out = F.replace(out, F.lit("$"), F.lit("\\$"))
    return out


def clean_text(c: Column, escape_dollars: bool = False) -> Column:
    """Trim, then strip markdown marks: the cleaning applied to model-written text."""
    return strip_markdown(trim_ws(c), escape_dollars)


def is_digits(c: Column) -> Column:
    """True when the trimmed text is a non-empty run of ASCII digits (null for null)."""
    return trim_ws(c).rlike("^[0-9]+$")
