"""Helpers for relative links (as they appear on pages) and absolute URLs (as they are fetched and stored)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    format_string,
    lit,
    lower,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

from gevel import site


def to_absolute_url(link: Column, host: str = site.HOST) -> Column:
    """Convert a relative link to an absolute URL."""
    return concat(lit(host), link)


def link_of(address: Column, host: str = site.HOST) -> Column:
    """Convert an absolute URL to a relative link; null for a URL on another host."""
    return when(address.startswith(host), substr(address, lit(len(host) + 1)))


def listing_id_of(address: Column) -> Column:
    """Extract the listing id from a URL like '.../huis-dorpsstraat-1/12345678/': the segment before the last slash."""
    return try_element_at(split(address, "/"), lit(-2))


def filter_listing_links(hrefs: Column) -> Column:
    """Filter an array of links down to the distinct links that point to a listing."""
    return array_distinct(
        F.filter(hrefs, lambda href: href.startswith(site.LISTING_PREFIX))
    )


def area_slug(area: Column) -> Column:
    """Convert a place name to its search URL slug, e.g. 'Den Haag' to 'den-haag'."""
    return replace(lower(area), lit(" "), lit("-"))


def build_search_url(
    slug: Column, page_number: Column, host: str = site.HOST
) -> Column:
    """Build the URL of a search results page for one area."""
    return to_absolute_url(format_string(site.SEARCH_PATH, slug, page_number), host)


def build_multi_area_search_url(
    slugs: Column, page_number: Column, host: str = site.HOST
) -> Column:
    """Build the URL of a search results page for an array of areas."""
    quoted_slugs = array_join(
        transform(slugs, lambda slug: concat(lit('"'), slug, lit('"'))), ","
    )
    return to_absolute_url(
        format_string(site.MULTI_AREA_SEARCH_PATH, quoted_slugs, page_number), host
    )
