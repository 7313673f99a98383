"""Run parameters shared by the jobs."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class RunSpec:
    """One run: a source system's batch, published for one environment.

    The defaults describe the standard daily run used by the job entry
    points: the ``crm`` system's busiest January batch, published to the
    ``dev`` environment of the ``DWH`` database on 2026-01-29.
    """

    source_system: str = "crm"
    batch: str = "2026012801"
    environment: str = "dev"
    base_database: str = "DWH"
    run_date: _dt.date = _dt.date(2026, 1, 29)
    # Published tables of the lake: qualified name -> table name in the folder.
    lake_tables: tuple[str, ...] = field(default=("pub_claim_lines", "pub_member_profiles"))
    lake_schema: str = "lake"

    @property
    def known_sources(self) -> list[str]:
        return [f"{self.lake_schema}.{name}" for name in self.lake_tables]


DEFAULT_RUN = RunSpec()

# Slice published by the single-table jobs, and the batch range they reload.
DEFAULT_SLICE = "east"
DEFAULT_BATCH_RANGE = ("2026012001", "2026012801")
