"""Validate saved API pages and select those that belong to a valid pagination sequence.

Pages may be duplicated, missing, or past the point where pagination should have stopped. Pagination
is replayed on page metadata only; response bodies are only ever shuffled by page key.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from earshot.functions.casts import to_bigint
from earshot.functions.dates import extract_date
from earshot.functions.payloads import is_json, parse
from earshot.functions.sql import PRECEDING_ROWS_FRAME, alias_exprs, alias_columns, over
from earshot.operators.joins import union_with_source

# Maximum number of plays the daily job ingests per pull. Only checked between pages.
DAILY_ITEM_CAP = 200


@dataclass(frozen=True)
class PaginationSpec:
    """Pagination settings for a response type: the sequence key (``walk``) and page position."""

    name: str
    walk: tuple[str, ...]
    position: str
    step: int = 1
    list_key: str = "items"

    @property
    def page_key(self) -> list[str]:
        """The columns that identify a page, used as the deduplication key."""
        return [*self.walk, self.position]


PULL_KEY = ("listener_id", "pull_id")
PLAYS = PaginationSpec("plays", PULL_KEY, "page_no")
FEATURES = PaginationSpec("features", PULL_KEY, "page_no", list_key="audio_features")
PLAYLISTS = PaginationSpec("playlists", PULL_KEY, "page_offset", step=50)
PLAYLIST_ITEMS = PaginationSpec(
    "playlist_items", (*PULL_KEY, "playlist_id"), "page_offset", step=100
)


def _with_parsed_response(pages: DataFrame, fields: str) -> DataFrame:
    """Parse ``fields`` from each JSON body into a ``response`` struct column."""
    response = parse("body", f"struct<{fields}>", salvage=True)
    return pages.selectExpr("*", f"explode(array({response})) AS response")


def _with_paging_metadata(pages: DataFrame, spec: PaginationSpec) -> DataFrame:
    """Add each page's item count as ``listed`` and its pagination fields as ``response``."""
    fields = (
        f"{spec.list_key} array<struct<>>, total string, cursors struct<before string>"
    )
    item_count_expr = f"array_size(response.{spec.list_key}) AS listed"
    return _with_parsed_response(pages, fields).selectExpr("*", item_count_expr)


def explode_page_items(
    pages: DataFrame, spec: PaginationSpec, schema: str
) -> DataFrame:
    """Explode pages into one row per item, replacing ``body`` with ``item_index`` and ``item``."""
    page_columns = [column for column in pages.columns if column != "body"]
    return _with_parsed_response(
        pages, f"{spec.list_key} array<struct<{schema}>>"
    ).selectExpr(
        *page_columns, f"posexplode(response.{spec.list_key}) AS (item_index, item)"
    )


def unreadable_pages(pages: DataFrame, spec: PaginationSpec) -> DataFrame:
    """Return the pages that have no parseable item list, with an added ``reason`` column."""
    reason = f"""CASE WHEN body IS NULL THEN 'no body'
        WHEN NOT {is_json("body")} THEN 'not JSON' ELSE 'no list' END"""
    invalid_pages = _with_paging_metadata(pages, spec).filter("listed IS NULL")
    return invalid_pages.selectExpr(*pages.columns, f"{reason} AS reason")


def unreadable_page_report(
    pages_by_spec: Mapping[PaginationSpec, DataFrame],
) -> DataFrame:
    """Count distinct unreadable pages and affected pulls by collection, day and reason."""
    unreadable = {
        spec.name: unreadable_pages(pages, spec).drop("body").distinct()
        for spec, pages in pages_by_spec.items()
    }
    return (
        union_with_source("collection", unreadable)
        .groupBy(
            "collection",
            *alias_columns(extracted_on=extract_date("extracted_at")),
            "reason",
        )
        .agg(
            *alias_columns(
                pages="count(*)", pulls=f"count(DISTINCT {', '.join(PULL_KEY)})"
            )
        )
    )


def _replay_pagination(
    pages: DataFrame,
    spec: PaginationSpec,
    paging_exprs: dict[str, str],
    has_next: str,
    cap: int | None,
) -> DataFrame:
    """Return one row per distinct page with ``item_count``, ``paging_exprs`` and ``accepted``.

    A page is reachable if every earlier position has a non-empty page that satisfies ``has_next``.
    """
    position, step = spec.position, spec.step
    is_valid = f"item_count > 0 AND {position} >= 0 AND {position} % {step} = 0"
    preceding_window = over(spec.walk, position, PRECEDING_ROWS_FRAME)
    conditions = [
        is_valid,
        f"count_if({is_valid} AND {has_next}) {preceding_window} * {step} = {position}",
    ]
    if cap is not None:
        conditions.append(
            f"coalesce(sum(if({is_valid}, item_count, 0)) {preceding_window}, 0) < {cap}"
        )
    return (
        _with_paging_metadata(pages, spec)
        .selectExpr(
            *spec.page_key,
            *alias_exprs(item_count="coalesce(listed, 0)", **paging_exprs),
        )
        .distinct()
        .selectExpr("*", f"{' AND '.join(conditions)} AS accepted")
    )


def scan_play_pages(
    pages: DataFrame, max_items: int | None = DAILY_ITEM_CAP
) -> DataFrame:
    """Replay backward cursor pagination over recent plays.

    Pagination stops at a missing or empty page, after a page without a cursor, or once ``max_items``
    is reached. Pages are never truncated, so a pull may exceed that limit.
    """
    paging_exprs = {"before_cursor": "response.cursors.before"}
    return _replay_pagination(
        pages, PLAYS, paging_exprs, "before_cursor != ''", max_items
    )


def scan_offset_pages(pages: DataFrame, spec: PaginationSpec) -> DataFrame:
    """Replay offset pagination, stopping at a missing or empty page, or at the page's ``total``."""
    paging_exprs = {"total": f"coalesce({to_bigint('response.total')}, 0)"}
    has_next = f"bigint(page_offset) + {spec.step} < total"
    return _replay_pagination(pages, spec, paging_exprs, has_next, cap=None)


def scan_library_pages(playlist_pages: DataFrame, item_pages: DataFrame) -> DataFrame:
    """Replay offset pagination for playlists and playlist items, and union the results."""
    scanned_pages = {
        PLAYLIST_ITEMS.name: scan_offset_pages(item_pages, PLAYLIST_ITEMS),
        PLAYLISTS.name: scan_offset_pages(playlist_pages, PLAYLISTS),
    }
    return union_with_source("collection", scanned_pages)


def accepted_pages(
    pages: DataFrame, scanned_pages: DataFrame, spec: PaginationSpec
) -> DataFrame:
    """Filter to the pages accepted in ``scanned_pages``, then deduplicate them by page key."""
    key = spec.page_key
    return pages.join(
        scanned_pages.filter("accepted").select(key), key, "semi"
    ).dropDuplicates(key)
