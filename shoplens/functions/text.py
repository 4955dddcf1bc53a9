"""Text scalars, JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts (what str.strip() removes), as a
# Java regex class: ASCII controls and space, NEL, no-break space, the
# Unicode space separators, line/paragraph separators and ideographic space.
_WS = ("[\\t\\n\\u000b\\u000c\\r\\u001c-\\u001f \\u0085\\u00a0\\u1680\\u2000-\\u200a"
       "\\u2028\\u2029\\u202f\\u205f\\u3000]")
_STRIP_RE = f"^{_WS}+|{_WS}+$"


def py_strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (no-break space included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STRIP_RE, "")
