"""Text helpers: manifest tokens, URL hosts and the reputable-source flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed files whose records the jobs ingest are named with this marker.
TRANSLATION_EXPORT_MARKER = ".translation.export.CSV.zip"

# News domains whose links are listed first in the top-articles ranking.
REPUTABLE_DOMAINS = (
    "apnews.com", "reuters.com", "bbc.com", "npr.org", "nytimes.com",
    "washingtonpost.com", "theguardian.com", "aljazeera.com", "dw.com",
)


def last_token(line: Column) -> Column:
    """Last token of a line split on runs of spaces and tabs."""
    stripped = F.regexp_replace(line, r"^[ \t]+|[ \t]+$", "")
    return F.element_at(F.split(stripped, r"[ \t]+"), -1)


def last_path_segment(url: Column) -> Column:
    """Part of a URL after its last ``/``."""
    return F.substring_index(url, "/", -1)


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/ ? # :``.

    NULL when the URL is NULL or has no ``://``.
    """
    return F.when(F.instr(url, "://") > 0,
                  F.lower(F.regexp_extract(url, r"://([^/?#:]*)", 1)))


def flag_reputable(url: Column, domains: Sequence[str] = REPUTABLE_DOMAINS,
                   match: str = "anywhere") -> Column:
    """1 when the URL mentions a listed domain, ignoring case; else 0.

    ``match='anywhere'`` looks for the domain as plain text anywhere in the URL
    (host, path or query). ``match='host'`` instead requires the URL's host to
    be the domain or end with a dot plus the domain.
    """
    lowered = F.lower(url)
    if match == "anywhere":
        hits = [F.instr(lowered, d.lower()) > 0 for d in domains]
    elif match == "host":
        host = url_host(url)
        hits = [(host == d.lower()) | host.endswith("." + d.lower()) for d in domains]
    else:
        raise ValueError(f"unknown match mode {match!r}")
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    return F.coalesce(any_hit, F.lit(False)).cast("int")
