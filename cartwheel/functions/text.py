"""Text normalisation.

Two different trims exist on purpose.  Cleaning strips *all* outer white
space, Unicode included (tabs, newlines, no-break spaces), while the staged
warehouse models remove only the ASCII space character, as SQL ``TRIM`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, the en quad to hair space range, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
OUTER_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_whitespace(text: Column) -> Column:
    """Remove every leading and trailing white-space character."""
    return F.regexp_replace(text, OUTER_WHITESPACE, "")


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and newlines stay."""
    return F.trim(text)
