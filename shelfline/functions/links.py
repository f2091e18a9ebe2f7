"""Parse product card links and resolve them to absolute URLs according to RFC 3986."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    when,
)

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+:"
_BASE_PARTS = rf"\A(({_SCHEME})?(?://[^/?#]*+)?)(([^?#]*/)?[^?#]*+)([^#]*+)"


def parse_base_url(url: Column) -> Column:
    """Parse a base URL into the struct that :func:`resolve_url` needs; computed once per shop."""
    origin, scheme, path, directory, query = (
        regexp_extract(url, _BASE_PARTS, group) for group in range(1, 6)
    )
    return struct(
        scheme.alias("scheme"),
        origin.alias("origin"),
        path.alias("path"),
        when(directory == "", "/").otherwise(directory).alias("folder"),
        query.alias("query"),
    )


def _extract_path(href: Column) -> Column:
    return substring_index(substring_index(href, "#", 1), "?", 1)


def absolute_path(href: Column, base: Column) -> Column:
    """Return the absolute path of ``href`` without removing dot segments.

    ``base`` is a struct from :func:`parse_base_url`.
    """
    path = _extract_path(href)
    return when(href.startswith("/"), path).otherwise(concat(base.folder, path))


def path_segments(path: Column) -> Column:
    """Split an absolute path into segments.

    A trailing '.' or '..' refers to a directory, so an empty segment is appended after it.
    """
    return split(substr(regexp_replace(path, r"/\.\.?\z", "$0/"), lit(2)), "/")


def after_segment(kept: Column, segment: Column) -> Column:
    """Append ``segment`` to the accumulated path ``kept``, resolving '.' and '..'."""
    return (
        when(segment == ".", kept)
        .when(segment == "..", regexp_replace(kept, r"/[^/]*+\z", ""))
        .otherwise(concat(kept, lit("/"), segment))
    )


def build_absolute_url(href: Column, base: Column, normalized_path: Column) -> Column:
    """Build the absolute URL of ``href``, given its :func:`absolute_path` without dot segments."""
    path = _extract_path(href)
    query_and_fragment = substr(href, length(path) + 1)
    return (
        when(href.rlike(rf"\A{_SCHEME}"), href)
        .when(href.startswith("//"), concat(base.scheme, href))
        .when(href.startswith("?"), concat(base.origin, base.path, href))
        .when(path == "", concat(base.origin, base.path, base.query, href))
        .otherwise(concat(base.origin, normalized_path, query_and_fragment))
    )


def resolve_url(href: Column, base: Column) -> Column:
    """Resolve ``href`` against a :func:`parse_base_url` struct, without encoding or decoding."""
    path = absolute_path(href, base)
    normalized = aggregate(path_segments(path), lit(""), after_segment)
    return build_absolute_url(
        href, base, when(path.contains("/."), normalized).otherwise(path)
    )


def is_page_link(href: Column) -> Column:
    """Return false for null, empty, fragment-only and ``javascript:`` links, true otherwise."""
    return coalesce(~href.rlike(r"\A(?:\z|#|javascript:)"), lit(False))
