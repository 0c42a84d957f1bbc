"""Load settings: zone, lookback, epoch and the clock of a run."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class LoadSettings:
    """Parameters shared by every load.

    ``zone``         -- zone of the stored local hours.
    ``lookback``     -- how far before a queue's newest stored hour a load re-reads,
                        so that late counters of recent hours are picked up.
    ``epoch_local``  -- first local instant any load reads (wall time in ``zone``).
    ``now_utc``      -- the run's clock as a UTC wall time; ``None`` means the
                        current time.  Pass it in to make a load repeatable.
    ``closed_hours_only`` -- end every range just before the UTC hour holding
                        ``now``, so that no partly filled hour is stored.
    """

    zone: str = "America/Lima"
    lookback: timedelta = timedelta(hours=2)
    epoch_local: datetime = datetime(2025, 8, 1, 0, 0, 0)
    now_utc: datetime | None = None
    closed_hours_only: bool = False

    def with_now(self, now_utc: datetime) -> "LoadSettings":
        return replace(self, now_utc=now_utc)

    @property
    def epoch_utc(self) -> datetime:
        """The epoch as a UTC wall time, using the zone's true offset at that instant."""
        aware = self.epoch_local.replace(tzinfo=ZoneInfo(self.zone))
        return aware.astimezone(timezone.utc).replace(tzinfo=None)

    @property
    def now(self) -> datetime:
        if self.now_utc is not None:
            return self.now_utc
        return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)

    @property
    def end_utc(self) -> datetime:
        """Inclusive upper bound of every load range."""
        now = self.now
        if self.closed_hours_only:
            hour = now.replace(minute=0, second=0, microsecond=0)
            return hour - timedelta(microseconds=1)
        return now
