"""Run state of the processed table, committed atomically with its rows as table metadata."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from tallyhouse.operators.periods import Month
from tallyhouse.sources.tables import TableVersion

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class RunProgress:
    """The latest processing timestamp and the months already consumed from staging.

    A restatement can write lines to a month before it is loaded, which must not mark that month as
    processed. It reuses the last run's `drop_negative` setting and records the version number it
    modified in `restated`, which tells the fact update to overwrite rather than merge.
    """

    last_run: datetime = EPOCH
    months: frozenset[Month] = frozenset()
    drop_negative: bool = False
    restated: int = 0

    @classmethod
    def of(cls, processed: TableVersion) -> RunProgress:
        """Read the saved progress. If there is none, all months in the table count as consumed."""
        notes = processed.notes
        return cls(
            datetime.fromisoformat(notes.get("last_run", EPOCH.isoformat())),
            frozenset(
                Month(*month) for month in notes.get("staged_months", processed.months)
            ),
            notes.get("drop_negative", False),
            notes.get("restated", 0),
        )

    def after_run(
        self, run_time: datetime, months: Iterable[Month], drop_negative: bool
    ) -> dict[str, Any]:
        """Return the metadata to commit with a run that consumed the given months."""
        return {
            "last_run": max(run_time, self.last_run).isoformat(),
            "staged_months": sorted(self.months.union(months)),
            "drop_negative": drop_negative,
        }

    def after_restating(self, version: int, run_time: datetime) -> dict[str, Any]:
        """Return the metadata to commit with a write that may delete lines from `version`."""
        return self.after_run(run_time, (), self.drop_negative) | {"restated": version}
