"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, the en quad to hair space range (U+2000 to U+200A), line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; keep case and inner text.

    Spark's ``trim`` removes only spaces, so the full character set is passed
    to ``btrim``.  NULL stays NULL.  Most texts begin and end with a visible
    ASCII character; these are left as they are, as ``btrim`` is slow.
    """
    c = F.col(col) if isinstance(col, str) else col
    last = F.substring(c, -1, 1)
    visible = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(visible, c).otherwise(F.btrim(c, F.lit(UNICODE_WHITESPACE)))
