"""Run settings shared by every job."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Parameters of one ingest run.

    ``as_of`` is the run instant: it fixes the accession-number year and the window in which recently
    changed catalog agents are visible even though they are not yet indexed.
    """

    as_of: str = "2024-02-01T00:00:00Z"
    repo_id: int = 2
    accession_started_status: int = 30
    package_complete_status: int = 90
    service: str = "catalog-ingest"
    manifest_base: str = "https://images.example.org/iiif/manifests/"
    download_base: str = "https://images.example.org/pdf//"
    staging_bucket: str = "ingest-staging"
    # Agents changed this many seconds before as_of are searched even when not yet indexed.
    recent_agent_seconds: int = 360
    # Redeliveries of one dedup id within this horizon are dropped.
    dedup_horizon_minutes: int = 5

    @property
    def repository(self) -> str:
        return f"/repositories/{self.repo_id}"

    @property
    def run_year(self) -> int:
        return int(self.as_of[:4])


DEFAULT = Settings()
