"""Helpers for building small synthetic directory pages."""

from __future__ import annotations

from datetime import UTC, datetime

from hearthstat.plans.directory.facilities import FIELD_MARKERS


def make_facility_html(number: int, **field_values: str | None) -> str:
    """Build the HTML for one facility. Each field defaults to its own name; pass None to omit it."""
    return "".join(
        f'<span id="{marker}{number}">{field_values.get(field, field)}</span>'
        for field, marker in FIELD_MARKERS.items()
        if field_values.get(field, field) is not None
    )


def make_page_row(
    page_id: int, html: str | None, url: str = "first", day: int = 1
) -> tuple:
    return page_id, url, datetime(2021, 1, day, tzinfo=UTC), html
