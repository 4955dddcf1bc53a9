"""URL scalars: origin, path, query parameters, product ids, resolution.

Everything except reference resolution is a JVM expression; resolution of
relative references follows the standard algorithm in a small Arrow-batched
helper (``urllib.parse.urljoin``), since dot-segment removal is iterative.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def url_origin(url: Column | str) -> Column:
    """``scheme://host`` of an absolute URL (NULL when it has none)."""
    u = _c(url)
    origin = F.regexp_extract(u, "^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    return F.when(origin != "", origin)


def url_host(url: Column | str) -> Column:
    """Host of an absolute URL, without user and port (NULL when it has none)."""
    return F.nullif(F.regexp_extract(_c(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^/?#\]]*\]|[^/?#:]*)", 1), F.lit(""))


def url_path(url: Column | str) -> Column:
    """Path component, as ``urlsplit(url).path`` gives it."""
    u = _c(url)
    no_query = F.regexp_extract(u, "^([^?#]*)", 1)
    no_scheme = F.regexp_replace(no_query, _SCHEME, "")
    return F.when(u.isNotNull(), F.regexp_replace(no_scheme, "^//[^/]*", ""))


def product_id(url: Column | str) -> Column:
    """Product id from a product URL's path.

    The path is split on '/'; the id is element 2 (0-based) when the path
    starts with '/dp', else element 3; NULL when that element is absent.
    """
    path = url_path(url)
    parts = F.split(path, "/", -1)
    return F.when(path.startswith("/dp"), F.get(parts, 2)).otherwise(F.get(parts, 3))


def query_param(url: Column | str, name: str) -> Column:
    """First value of query parameter ``name``, percent-decoded ('+' = space).

    NULL when the parameter is absent.
    """
    u = _c(url)
    pattern = "^[^?#]*\\?(?:[^#]*?&)??" + name + "=([^&#]*)"
    raw = F.regexp_extract(u, pattern, 1)
    return F.when(u.rlike(pattern), F.try_url_decode(raw))


# Links whose resolution needs no rewriting: absolute ones, and rooted ones without dot segments.
_ABSOLUTE = r"^https?://[^\s/?#]+(/[^\s?#]*)?(\?[^\s#]+)?(#\S+)?$"
_ROOTED = r"^/(?!/)(?!\.)(?:(?!/\.)[^\s?#])*(\?[^\s#]+)?(#\S+)?$"
_BASE = r"^https?://[^\s/?#\[\]]+(?:[/?#]|$)"


def _resolved(base: str | None, href: str | None) -> str | None:
    if base is None or href is None:
        return href
    try:
        return urljoin(base, href)
    except ValueError:
        return None


@F.pandas_udf(T.StringType())
def _urljoin_udf(base: pd.Series, href: pd.Series) -> pd.Series:
    return pd.Series([_resolved(b, h) for b, h in zip(base, href)], dtype=object)


def url_join(base: Column | str, href: Column | str) -> Column:
    """Resolve ``href`` against ``base`` (standard relative-reference rules).

    Without a base the link stays as it is.  A link that can't be resolved, such
    as one with half an IPv6 address, gives NULL.
    """
    b, h = _c(base), _c(href)
    known = F.coalesce(b.rlike(_BASE), F.lit(False))
    absolute = F.coalesce(known & h.rlike(_ABSOLUTE) & ~h.rlike(r"[\[\]]"), F.lit(False))
    rooted = F.coalesce(known & h.rlike(_ROOTED), F.lit(False))
    rest = ~(absolute | rooted)
    return (F.when(absolute, h).when(rooted, F.concat(url_origin(b), h))
             .otherwise(_urljoin_udf(F.when(rest, b), F.when(rest, h))))


def form_encode(value: Column | str) -> Column:
    """``application/x-www-form-urlencoded`` value, as Python's urlencode writes it.

    Java's encoder escapes '~' and keeps '*'; Python's does the reverse, so
    both are swapped back after ``url_encode``.
    """
    enc = F.url_encode(_c(value))
    return F.replace(F.replace(enc, F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def relay_url(target: Column | str, api_key: str, base: str, country_code: str = "US") -> Column:
    """Relay request URL carrying the target URL, key and country."""
    return F.concat(F.lit(base + "?url="), form_encode(target),
                    F.lit("&api_key="), form_encode(F.lit(api_key)),
                    F.lit("&country_code="), form_encode(F.lit(country_code)))


VALID_URL = r"^https?://[^\s/?#]+[^\s]*$"


def is_valid_url(url: Column | str) -> Column:
    """Absolute http(s) URL with a host and no white space."""
    return F.coalesce(_c(url).rlike(VALID_URL), F.lit(False))
