"""The execution context shared by all jobs."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airgrid.settings import Settings
from airgrid.sources.tables import Table
from airgrid.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Guide:
    """Job context for one deployment of the guide: its warehouse, output folder, clock and settings.

    ``stop_requested`` is called with the step name before each job step. If it returns True, the job stops
    cleanly at that point. When ``is_shared`` is set, no job starts while another run is writing the same tables.
    """

    warehouse: Warehouse
    outbound: str
    settings: Settings
    stop_requested: Callable[[str], bool] | None = None
    is_shared: bool = True
    _opened: float = field(default_factory=time.monotonic, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def read(self, table: Table, where: str | None = None) -> DataFrame:
        return self.warehouse.read(table, where)

    def wall_clock(self) -> datetime:
        """Return ``settings.now`` plus the elapsed time. Business rules use the fixed ``now`` instead."""
        return self.settings.now + timedelta(seconds=time.monotonic() - self._opened)

    def at(self, now: datetime) -> Guide:
        """Return a copy of this context with its clock set to ``now``."""
        return replace(
            self, settings=replace(self.settings, now=now), _opened=time.monotonic()
        )

    def stopping_before(self, step: str) -> Guide:
        """Return a copy of this context whose jobs stop before ``step``."""
        return replace(self, stop_requested=lambda name: name == step)
