"""Pagination helpers for the public feed. Page numbers and feed positions are 1-based."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, collect_list, nullifzero, sort_array, when

from amparo.functions.times import floor_div

PAGE_SIZE = 5


def validate_page(page: object) -> int:
    """Return ``page``, raising ``ValueError`` unless it is a positive integer."""
    if isinstance(page, bool) or not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be an integer of at least 1, not {page!r}")
    return page


def parse_page_parameter(raw_page: Column) -> Column:
    """Parse a raw page parameter, returning 1 if it is missing and null if it is invalid."""
    page = when(raw_page.rlike(r"\A[0-9]{1,18}\z"), raw_page).try_cast("long")
    return when(raw_page.isNull(), 1).otherwise(nullifzero(page))


def position_to_page(position: Column) -> Column:
    """Return the page number for a position or, equivalently, the page count for a row count."""
    return floor_div(position + (PAGE_SIZE - 1), PAGE_SIZE)


def position_to_slot(position: Column) -> Column:
    """Return the 1-based index of a position within its page."""
    return ((position - 1) % PAGE_SIZE + 1).cast("int")


def concat_sorted_ids(incident_id: Column) -> Column:
    """Aggregate a page's ids into a comma-separated string, in ascending order."""
    return array_join(sort_array(collect_list(incident_id)).cast("array<string>"), ",")
