"""Column expressions for parsing URLs and extracting links from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Comments and scripts match without capturing a host, so links inside them are skipped.
_LINKED_HOST = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)(?![^<>]*\srel\s*=\s*["']?[\w ]*\b(?:nofollow|ugc|sponsored)\b)"""
    r"""[^<>]*?\shref\s*=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?``, ``#`` or the end; empty if absent."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment; empty if the URL lacks ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def extract_linked_hosts(html: Column) -> Column:
    """Extract the distinct hosts of a page's absolute links, excluding nofollow, ugc and sponsored links."""
    hosts = F.array_remove(F.regexp_extract_all(html, F.lit(_LINKED_HOST), 1), "")
    return F.array_distinct(F.transform(hosts, _lower_ascii))
