"""Trimming text fields the way the feeds need it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space characters stripped from both ends of a text field: the plain
# space, no-break space, Ogham space mark, the en quad to hair space block
# (U+2000 to U+200A), narrow no-break space, medium mathematical space and the
# ideographic space. Tabs and line breaks are not spaces and are kept.
SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing Unicode spaces (not tabs)."""
    return F.btrim(_col(c), F.lit(SPACES))


def clean_text(c: Column | str) -> Column:
    """Trim Unicode spaces; an empty result becomes NULL."""
    return F.nullif(strip_spaces(c), F.lit(""))
