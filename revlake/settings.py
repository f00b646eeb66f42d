"""Run settings shared by every stage of a review job.

A run is fully described by these values, so the same input and settings always
produce the same tables.  The clock is read once, when the settings are made,
and every stage uses the same ``run_ts`` and ``as_of`` values.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


@dataclass(frozen=True)
class RunSettings:
    """Identity and clock of one run.

    ``run_ts`` stamps ``ingestion_ts``; ``as_of`` is the date after which a
    review counts as future-dated; ``source`` is recorded as ``source_file``.
    """

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    run_ts: dt.datetime = field(default_factory=_utc_now)
    as_of: dt.date | None = None
    source: str = "feeds"

    def __post_init__(self):
        ts = self.run_ts
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=dt.timezone.utc)
            object.__setattr__(self, "run_ts", ts)
        if self.as_of is None:
            object.__setattr__(self, "as_of", ts.astimezone(dt.timezone.utc).date())

    def with_source(self, source: str) -> "RunSettings":
        return RunSettings(self.run_id, self.run_ts, self.as_of, source)

    @property
    def run_epoch_seconds(self) -> int:
        return int((self.run_ts - _EPOCH).total_seconds())

    def ingestion_ts(self) -> Column:
        """The run timestamp as a Spark timestamp, independent of the session time zone."""
        return F.timestamp_seconds(F.lit(self.run_epoch_seconds))

    def as_of_date(self) -> Column:
        return F.lit(self.as_of)


# The settings used when replaying a stored feed: a fixed run id and clock make
# every output reproducible, so reruns and comparisons give equal tables.
REPLAY_RUN = RunSettings(
    run_id="fixture-run",
    run_ts=dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
    as_of=dt.date(2025, 1, 1),
    source="feeds",
)
