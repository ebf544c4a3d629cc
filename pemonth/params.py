"""Run parameters: the reporting date, the run timestamp and the window length.

A run never reads the host clock. ``as_of`` fixes the current month and the end
of the price window, ``run_ts`` is stamped on every written row, so a run can be
repeated and gives the same table. Defaults can be set per session with the
``pemonth.asOf``, ``pemonth.runTs`` and ``pemonth.years`` settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

DEFAULT_AS_OF = dt.date(2026, 6, 20)
DEFAULT_RUN_TS = dt.datetime(2026, 6, 20, 6, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_YEARS = 20


@dataclass(frozen=True)
class RunParams:
    as_of: dt.date = DEFAULT_AS_OF
    run_ts: dt.datetime = DEFAULT_RUN_TS
    years: int = DEFAULT_YEARS

    @property
    def month(self) -> dt.date:
        """First day of the as_of month: the month a live ratio belongs to."""
        return self.as_of.replace(day=1)

    @property
    def window_start(self) -> dt.date:
        """First local date of the trailing price window (as_of minus N years)."""
        y = self.as_of.year - self.years
        try:
            return self.as_of.replace(year=y)
        except ValueError:  # 29 February into a non-leap year
            return dt.date(y, 2, 28)

    @property
    def previous_run(self) -> dt.datetime:
        """The scheduled run before this one: the 1st of the as_of month, 06:00 UTC."""
        return dt.datetime.combine(self.month, dt.time(6), dt.timezone.utc)

    def with_as_of(self, as_of: dt.date, run_ts: dt.datetime) -> "RunParams":
        return replace(self, as_of=as_of, run_ts=run_ts)

    @classmethod
    def from_session(cls, spark) -> "RunParams":
        as_of = spark.conf.get("pemonth.asOf", None)
        run_ts = spark.conf.get("pemonth.runTs", None)
        years = spark.conf.get("pemonth.years", None)
        p = cls()
        if as_of:
            p = replace(p, as_of=dt.date.fromisoformat(as_of))
        if run_ts:
            ts = dt.datetime.fromisoformat(run_ts)
            if ts.tzinfo is None:
                ts = ts.replace(tzinfo=dt.timezone.utc)
            p = replace(p, run_ts=ts)
        if years:
            p = replace(p, years=int(years))
        return p
