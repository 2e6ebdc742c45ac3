"""Settings of the stages: which tenders enter the log, from which columns, and where it is split."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tenderlog import preset


@dataclass(frozen=True)
class Settings:
    """What the three stages select; the defaults are those of :mod:`tenderlog.preset`.

    cohort: for columns of the cleaned notices, the texts that they may hold.
    event_sources: table, time column and activity of each kind of event.
    excluded_regions: regions whose rows the log leaves out.
    thresholds: label and amount of each split.
    type_thresholds: for each contract type, the amount that splits its rows.
    split_regions: regions whose rows are split.
    profiled: for tables of the catalogue, the columns whose values are profiled.
    """

    cohort: dict[str, list[str]] = field(default_factory=lambda: preset.COHORT_FILTERS)
    event_sources: list[tuple[str, str, str]] = field(default_factory=lambda: preset.EVENT_SOURCES)
    excluded_regions: list[str] = field(default_factory=lambda: preset.EXCLUDED_REGIONS)
    thresholds: list[tuple[str, float]] = field(default_factory=lambda: preset.THRESHOLDS)
    type_thresholds: list[tuple[str, float]] = field(default_factory=lambda: preset.TYPE_THRESHOLDS)
    split_regions: list[str] = field(default_factory=lambda: preset.SPLIT_REGIONS)
    profiled: dict[str, list[str]] = field(default_factory=lambda: preset.PROFILED_COLUMNS)

    def table(self, name: str) -> str:
        """The name of a stored table under these settings; other settings never read it."""
        if self == Settings():
            return name
        return f"{name}-{hashlib.sha1(repr(self).encode()).hexdigest()[:12]}"

    def event_columns(self) -> dict[str, list[str]]:
        """Columns of each event table (cleaned notices) that its events and the cohort need, each once."""
        found = {preset.NOTICES: [preset.CASE_COL, *preset.CASE_ATTRIBUTES, *self.cohort]}
        for table, column, _ in self.event_sources:
            found.setdefault(table, [preset.CASE_COL]).append(column)
        return {table: list(dict.fromkeys(columns)) for table, columns in found.items()}

    def check(self, tables: dict[str, DataFrame]) -> None:
        """Raise ValueError for unknown tables and columns, or if no notice can start a case."""
        for table, column, _ in self.event_sources:
            if table not in tables:
                raise ValueError(f"event source {table} is not an event table")
            if column not in tables[table].columns:
                raise ValueError(f"event source {table} has no column {column}")
        for table, columns in self.profiled.items():
            if table in tables and (missing := sorted(set(columns) - set(tables[table].columns))):
                raise ValueError(f"profiled table {table} has no column {', '.join(missing)}")
            if table not in tables and table not in preset.PROFILED_COLUMNS:
                raise ValueError(f"profiled table {table} is not a table of the catalogue")
        unknown = sorted(set(self.cohort) - set(tables[preset.NOTICES].columns))
        if unknown:
            raise ValueError(f"notices have no column {', '.join(unknown)}")
        if preset.START_ACTIVITY not in [a for t, _, a in self.event_sources if t == preset.NOTICES]:
            raise ValueError(f"no column of {preset.NOTICES} gives {preset.START_ACTIVITY} events")


DEFAULT = Settings()

#: A study of the special sectors, whose contracts start when the work does.
SPECIAL_SECTORS = Settings(
    cohort={"settore": ["SPECIALI"], "anno_pubblicazione": [str(year) for year in range(2018, 2025)]},
    event_sources=[
        (table, "data_inizio_effettiva" if activity == "CONTRACT_START" else column, activity)
        for table, column, activity in preset.EVENT_SOURCES
    ],
    profiled={preset.NOTICES: ["cod_cpv", "cf_amministrazione_appaltante"]},
)
