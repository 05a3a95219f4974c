"""Storage layout of the data lake."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LakePaths:
    """Paths of the raw, silver and warehouse layers. They may be on different file systems."""

    raw_quotes: str
    rejected_quotes: str
    quarantined_quotes: str
    landing_progress: str
    merge_progress: str
    prepared_history: str
    history_archive: str
    silver: str
    warehouse: str

    @classmethod
    def under(cls, root: str) -> LakePaths:
        """Return the standard layout under `root`."""
        return cls(
            raw_quotes=f"{root}/raw/quotes",
            rejected_quotes=f"{root}/raw/rejected",
            quarantined_quotes=f"{root}/raw/quarantined",
            landing_progress=f"{root}/progress/landing",
            merge_progress=f"{root}/progress/merge",
            prepared_history=f"{root}/raw/history",
            history_archive=f"{root}/archive/history",
            silver=f"{root}/silver",
            warehouse=f"{root}/warehouse",
        )
