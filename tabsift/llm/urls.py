"""Column expressions for parsing URLs. Malformed and null URLs never raise an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_sort,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    split,
    trim,
)

from tabsift.llm.rows import sanitize_text

# Capture groups: host, port, path and query. The scheme, user info and fragment are ignored.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?"
    r"(\[[^\]/]*+\]|[^/?#:]*+)(:\d*+)?([^?#]*+)\??([^#]*+)"
)


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL or bare hostname. Null gives an empty string."""
    return rtrim(_part(url, 1), lit("."))


def url_key(url: Column | str) -> Column:
    """Build a SURT-style key that sorts a domain's pages together across schemes and subdomains.

    ``https://www.Blog.example.org:443/a?y=2&x=1#top`` becomes ``org,example,blog)/a?x=1&y=2``.
    """
    host_labels = split(regexp_replace(extract_host(url), r"^www\d*\.", ""), r"\.")
    query_params = array_sort(array_remove(split(_part(url, 4), "&"), ""))
    key = concat(
        array_join(reverse(host_labels), ","),
        regexp_replace(_part(url, 2), "^:(80|443)?$", ""),
        lit(")/"),
        regexp_replace(_part(url, 3), "^/", ""),
        regexp_replace(array_join(query_params, "&"), "(?s)^(?=.)", "?"),
    )
    return regexp_replace(key, r"[\x00-\x20\x7f]", "%20")


def _part(url: Column | str, group: int) -> Column:
    return regexp_extract(lower(trim(sanitize_text(url))), _URL_PATTERN, group)
