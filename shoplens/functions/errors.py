"""Error-row scalars: stable ids, name categories, HTTP and network codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def error_id(request_url: Column, reason: Column) -> Column:
    """Lower-case hex MD5 of the request URL followed by the reason."""
    return F.md5(F.concat(F.coalesce(request_url, F.lit("")), F.coalesce(reason, F.lit(""))))


# Ordered substring rules for error-name categories: (substrings, category).
CATEGORY_RULES = [
    (("Timeout", "Connection"), "Network"),
    (("Response", "Status"), "Response"),
    (("Parsing",), "Parsing"),
    (("Scraper",), "ScraperConfiguration"),
]
DEFAULT_CATEGORY = "General"


def error_category(name: Column) -> Column:
    """Category of an error or failure name; first matching rule wins."""
    expr = None
    for subs, category in CATEGORY_RULES:
        cond = None
        for s in subs:
            c = name.contains(s)
            cond = c if cond is None else cond | c
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(DEFAULT_CATEGORY))


def response_reason(status: Column) -> Column:
    """Reason for a non-200 HTTP status: not found, server error, other."""
    return (F.when(status == 404, F.lit("NOT_FOUND"))
            .when(status >= 500, F.lit("SERVER_ERROR"))
            .otherwise(F.lit("UNEXPECTED_STATUS")))


# Network failure kinds with their own reason; any other kind is a
# connection error.
NETWORK_REASONS = {
    "DNSLookupError": "DNS_LOOKUP_FAILURE",
    "TimeoutError": "TIMEOUT",
    "TCPTimedOutError": "TIMEOUT",
}
NETWORK_DEFAULT = "CONNECTION_ERROR"


def network_reason(kind: Column) -> Column:
    expr = None
    for k, reason in NETWORK_REASONS.items():
        expr = F.when(kind == k, F.lit(reason)) if expr is None else expr.when(kind == k, F.lit(reason))
    return expr.otherwise(F.lit(NETWORK_DEFAULT))
