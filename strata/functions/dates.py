"""Multi-layout date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted release-date layouts, tried in this order (so ambiguous dates are day-first).
DATE_LAYOUTS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy", "MM/dd/yyyy", "dd-MM-yyyy", "MM-dd-yyyy")


def _layout_pattern(layout: str) -> str:
    rx = layout.replace("yyyy", "\\d{4}").replace("MM", "\\d{2}").replace("dd", "\\d{2}")
    return f"^{rx}$"


def parse_date(c: Column | str, layouts=DATE_LAYOUTS) -> Column:
    """The first layout that matches the whole (untrimmed) text and names a real day.

    Each layout is guarded by an exact pattern (four-digit year, two-digit month and day),
    so one-digit fields, padding, time suffixes and words give NULL in any ANSI mode.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[
        F.when(c.rlike(_layout_pattern(layout)), F.try_to_date(c, layout))
        for layout in layouts
    ])
