"""URL column expressions: filenames, resolution against a page, validity, stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_filename(url: Column) -> Column:
    """Last path segment without query or fragment; not percent-decoded."""
    bare = F.substring_index(F.substring_index(url, "?", 1), "#", 1)
    return F.substring_index(bare, "/", -1)


def url_origin(page_url: Column) -> Column:
    """Scheme and host of a page URL ('https://host')."""
    return F.substring_index(page_url, "/", 3)


def resolve_url(page_url: Column, href: Column) -> Column:
    """Keep an href starting with 'http'; otherwise append it to the page's origin."""
    origin = url_origin(page_url)
    return (
        F.when(href.startswith("http"), href)
        .when(href.startswith("/"), F.concat(origin, href))
        .otherwise(F.concat(origin, F.lit("/"), href))
    )


def has_scheme_and_host(url: Column) -> Column:
    """A scheme followed by '://' and a non-empty host; spaces in the path are fine."""
    return F.coalesce(url.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+"), F.lit(False))


def url_version(url: Column) -> Column:
    """Text after the last '-' of a URL, up to the next '.' ('...-0002.xlsx' -> '0002')."""
    tail = F.substring_index(url, "-", -1)
    return F.when(url.contains("-"), F.substring_index(tail, ".", 1))


def url_month(url: Column) -> Column:
    """First day of the 'YYYY-MM' upload folder in a URL path, NULL without one."""
    ym = F.regexp_extract(url, r"/((?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2]))/", 1)
    return F.when(ym != "", F.to_date(F.concat(ym, F.lit("-01"))))


def links_to_json(links: Column) -> Column:
    """A link array as JSON text; NULL becomes '[]'."""
    return F.to_json(F.coalesce(links, F.array().cast("array<string>")))


def links_from_json(text: Column) -> Column:
    """JSON text to a link array; missing or empty text means no links."""
    parsed = F.from_json(text, "array<string>")
    return F.coalesce(parsed, F.array().cast("array<string>"))
