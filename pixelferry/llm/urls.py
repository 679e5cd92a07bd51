"""URL host extraction and SURT-style keys that sort all URLs of a site together."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    when,
)

# Capture groups: host, port, path and query.
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:]*)(?::(\d*))?([^?#]*)\??([^#]*)"
)


def url_host(url: Column) -> Column:
    """Return the lowercased host, or null if the URL has none."""
    return nullif(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(""))


def url_key(url: Column) -> Column:
    """The reversed-host key: ``com,example,blog)/a?x=1`` for ``https://blog.example.com/a?x=1``.

    Case, scheme, user, ``www.``, a default port, a final slash, the order of parameters and the
    fragment make no difference. What is no URL is its own key, and null has the key ``-``.
    """
    lower_url = lower(make_valid_utf8(url))
    host, port, path, query = (
        regexp_extract(lower_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = split(regexp_replace(host, r"^www\.|\.$", ""), r"\.")
    key = concat(
        array_join(reverse(host_labels), ","),
        when(port.isin("", "80", "443"), "").otherwise(concat(lit(":"), port)),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        when(query == "", "").otherwise("?"),
        array_join(sort_array(split(query, "&")), "&"),
    )
    key_or_fallback = (
        when(host != "", key).when(lower_url != "", lower_url).otherwise("-")
    )
    return regexp_replace(key_or_fallback, r"[\x00-\x20]", "%20")
