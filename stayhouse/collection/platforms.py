"""Booking platform definitions and their search parameters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayhouse.functions.snapshots import platform


@dataclass(frozen=True)
class Platform:
    """A booking site, searched once per combination of check-in date, stay length and page offset.

    `search_path` is a format string that takes the check-in date, check-out date and page offset.
    `layout` is the result page layout, either 'cards' or 'tiles'.
    """

    name: str
    site: str
    layout: str
    search_path: str
    date_format: str
    stay_lengths: tuple[int, ...] = (1,)
    page_offsets: tuple[int, ...] = (0,)

    def matches(self) -> Column:
        """Return a case-insensitive predicate that matches `source_platform` to this platform."""
        return platform() == self.name.lower()

    def search_url(
        self, checkin_col: str, checkout_col: str, offset_col: str
    ) -> Column:
        stay_dates = (
            F.date_format(date_col, self.date_format)
            for date_col in (checkin_col, checkout_col)
        )
        return F.format_string(self.site + self.search_path, *stay_dates, offset_col)


STAYLO = Platform(
    name="staylo",
    site="https://www.staylo.example",
    layout="cards",
    search_path="/search?checkin=%s&checkout=%s&offset=%d",
    date_format="yyyy-MM-dd",
    page_offsets=tuple(range(0, 250, 25)),
)

ROAMVI = Platform(
    name="Roamvi.example",
    site="https://www.roamvi.example",
    layout="tiles",
    search_path="/hotels?d=%s_%s",
    date_format="ddMMyyyy",
    stay_lengths=(1, 2),
)

PLATFORMS = (STAYLO, ROAMVI)
