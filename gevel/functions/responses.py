"""Classify requests by their ``worker``, ``status`` and ``title`` columns. The predicates never return null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

from gevel import site


def is_captcha() -> Column:
    """Check whether the response is the site's captcha page."""
    return col("title").contains(site.CAPTCHA_TITLE).eqNullSafe(True)


def is_outage() -> Column:
    """Check whether the response is the site's outage page."""
    return col("title").contains(site.OUTAGE_TITLE).eqNullSafe(True)


def is_blocked() -> Column:
    """Check whether the request was blocked by an HTTP status or a captcha."""
    return col("status").isin(*site.BLOCKED_STATUSES).eqNullSafe(True) | is_captcha()


def worker_role() -> Column:
    """Derive the role ('crawler' or 'scraper') from the worker name."""
    return when(col("worker").startswith("Crawler"), "crawler").otherwise("scraper")


def status_counts() -> dict[str, Column]:
    """Return one count aggregate per monitored HTTP status, keyed as ``status_200`` and so on."""
    return {
        f"status_{code}": count_if(col("status") == code)
        for code in site.MONITORED_STATUSES
    }
