"""The run timestamp and business rules passed to every job."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone


@dataclass(frozen=True)
class GuideWindow:
    """An inclusive range of guide days, from ``first`` to ``days`` days later."""

    first: date
    days: int

    @property
    def last(self) -> date:
        return self.first + timedelta(days=self.days)

    @property
    def dates(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(self.days + 1)]


@dataclass(frozen=True)
class Settings:
    """Configuration for a job run.

    ``now`` is a naive datetime in local wall-clock time. The library never reads the session time
    zone, so runs are reproducible in any environment.
    """

    now: datetime
    utc_offset_seconds: int = 7 * 3600

    # Feeds: the sources, the channels they supply, and how far ahead airings are imported.
    inhouse_source: str = "HDVN"
    third_party_source: str = "3RD"
    national_channels: tuple[str, ...] = tuple(
        f"VTV{number}" for number in range(1, 10)
    )
    inhouse_feed_min_seconds: int = 180
    horizon_days: int = 8

    # Repairs: the fallback genre, and the duration thresholds for hiding an airing from the guide.
    default_genre: str = "0x0_0x0_0"
    inhouse_hidden_below_seconds: int = 180
    other_hidden_up_to_seconds: int = 60

    # Publishing.
    web_export_on: bool = True
    xml_export_on: bool = True
    json_export_on: bool = True
    image_host: str = "https://img.example.test/"
    vietnamese_site: int = 1
    ack_timeout_hours: int = 3

    # Housekeeping.
    stuck_after_seconds: int = 3600
    staging_keep_days: int = 30
    export_keep_days: int = 3
    log_keep_days: int = 30
    history_keep_days: int = 1

    def __post_init__(self) -> None:
        if self.now.tzinfo is not None:
            raise ValueError(
                "now is local wall-clock time; give its zone as utc_offset_seconds"
            )

    @property
    def today(self) -> date:
        return self.now.date()

    @property
    def now_epoch(self) -> int:
        local_tz = timezone(timedelta(seconds=self.utc_offset_seconds))
        return int(self.now.replace(tzinfo=local_tz).timestamp())

    @property
    def horizon(self) -> GuideWindow:
        """The range of start dates that an import accepts."""
        return GuideWindow(self.today, self.horizon_days)

    def days_ago(self, days: int) -> date:
        return self.today - timedelta(days=days)

    def export_window(self, days: int | None) -> GuideWindow:
        """Return the guide days to export, starting yesterday. ``days`` defaults to 1 if it is None or 0."""
        if days is not None and days < 0:
            raise ValueError(f"days must not be negative, got {days}")
        return GuideWindow(self.days_ago(1), days or 1)
