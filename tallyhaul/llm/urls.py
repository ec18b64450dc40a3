"""Column expressions for parsing URLs and extracting canonical and redirect targets from HTML.

An address is a URL with its scheme and fragment removed and its host lowercased.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    btrim,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
)

# A tag match cannot extend past the next "<", which keeps matching linear on malformed HTML.
_COMMENT_OR_SCRIPT_PATTERN = r"<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_LINK_OR_META_PATTERN = rf"(?is){_COMMENT_OR_SCRIPT_PATTERN}|(<(?:link|meta)\s[^<>]*+>)"
_CANONICAL_PATTERN = r"""(?is)^<link(?=.*\srel\s*=\s*(?:["'][^"']*\b)?canonical\b)"""
_HREF_PATTERN = r""".*?\shref\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
_REFRESH_PATTERN = r"""(?is)^<meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b)"""
_REFRESH_TARGET_PATTERN = (
    r""".*?\scontent\s*=\s*+["']?[\s\d.]*+[;,]\s*+(?:url\s*=\s*)?+["']?([^"'>\s]+)"""
)

# URL parts that sites commonly redirect or ignore: host prefixes, index files, tracking parameters.
_MIRROR_PREFIX_PATTERN = r"^(?:www|m)\.(?=.*\.)"
_DEFAULT_FILE_PATTERN = r"/(?:index\.(?:html?|php))?\z"
_TRACKING_PARAMETER_PATTERN = r"^(?:utm_[a-z]+|gclid|fbclid)(?:=|\z)"


def extract_address(url: Column) -> Column:
    """Strip the scheme and fragment and lowercase the host. Return null if there is no "://"."""
    address = when(url.contains("://"), regexp_extract(url, r"://([^#]*)", 1))
    host = translate(
        extract_host(address), string.ascii_uppercase, string.ascii_lowercase
    )
    return concat(host, regexp_extract(address, r"(?s)[/?].*", 0))


def extract_host(address: Column) -> Column:
    """Extract the host from an address, including any username and port."""
    return regexp_extract(address, r"^[^/?]*", 0)


def extract_path(address: Column) -> Column:
    """Extract the path from an address, excluding the query string."""
    return regexp_extract(address, r"^[^/?]*([^?]*)", 1)


def normalize_address(address: Column) -> Column:
    """Normalize an address so that variants that conventionally serve the same page are equal."""
    params = split(regexp_extract(address, r"(?s)\?(.*)", 1), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN)
    )
    query = concat(lit("?"), array_join(sort_array(filtered_params), "&"))
    return concat(
        regexp_replace(extract_host(address), _MIRROR_PREFIX_PATTERN, ""),
        regexp_replace(extract_path(address), _DEFAULT_FILE_PATTERN, ""),
        regexp_replace(query, r"^\?\z", ""),
    )


def extract_declared_references(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        raw_target = concat(
            regexp_extract(tag, _CANONICAL_PATTERN + _HREF_PATTERN, 1),
            regexp_extract(tag, _REFRESH_PATTERN + _REFRESH_TARGET_PATTERN, 1),
        )
        return replace(btrim(raw_target, lit("\"' \t\r\n")), lit("&amp;"), lit("&"))

    tags = array_remove(regexp_extract_all(html, lit(_LINK_OR_META_PATTERN), 1), "")
    return array_remove(transform(tags, extract_target), "")


def resolve_reference(reference: Column, base: Column) -> Column:
    """Resolve a reference against `base` to an address. Return null for URIs such as mailto:."""
    base_host = extract_host(base)
    base_path = extract_path(base)
    ref_path = regexp_extract(reference, r"^[^?#]*", 0)
    query = regexp_extract(reference, r"^[^?#]*([^#]*)", 1)
    full_path = (
        when(ref_path == "", base_path)
        .when(ref_path.startswith("/"), ref_path)
        .otherwise(
            concat(regexp_extract(base_path, r"(?s)^(.*)/", 1), lit("/"), ref_path)
        )
    )
    return (
        when(reference.startswith("//"), extract_address(concat(lit(":"), reference)))
        .when(
            reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), extract_address(reference)
        )
        .when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(reference.startswith("#"), base)
        .otherwise(concat(base_host, _remove_dot_segments(full_path), query))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        dot_cases = when(segment == "..", parent).when(segment == ".", acc)
        return dot_cases.otherwise(array_append(acc, segment))

    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), apply_segment
    )
    return when(path.contains("/."), array_join(resolved_segments, "/")).otherwise(path)
