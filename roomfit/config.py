"""Settings of the matching job, with the business defaults in one place."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from decimal import Decimal


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds, weights and vocabulary of the daily room/renter matching.

    ``run_ts`` is the one clock reading of a run: the snapshot day, the stale
    date rule and the ``created_at`` stamp all derive from it.
    """

    run_ts: str = "2024-02-01 08:00:00"
    snapshot_lag_days: int = 1
    neighbor_radius: int = 2

    # Eligibility rules.
    price_band: int = 1000
    lease_days: int = 365
    lease_months: int = 12

    # Candidate pairs one join task should produce at most; hotter places are split.
    pairs_per_task: int = 500_000

    # Caps: rooms kept per renter first, then renters kept per room.
    rooms_per_renter: int = 20
    renters_per_room: int = 200

    # Vocabulary.
    shared_labels: tuple[str, ...] = ("shared", "sublet")
    shared_label: str = "shared"
    whole_label: str = "whole"
    yes_label: str = "yes"
    blank_mobile: str = "    "
    inactive_status: str = "inactive"

    # Primary score: (base - price_factor * |budget - p|) + (base - level_penalty * level).
    primary_base: int = 50
    price_factor: Decimal = Decimal("0.05")
    level_penalty: int = 10
    near_distance: int = 1000

    # Amenity points as (wanted and present, wanted and absent, otherwise).
    toilet_points: tuple[int, int, int] = (30, 0, 15)
    lift_points: tuple[int, int, int] = (10, 0, 5)
    balcony_points: tuple[int, int, int] = (10, 5, 0)
    # Near station points as (wanted and near, wanted and not near, otherwise).
    near_points: tuple[int, int, int] = (30, 0, 13)
    line_points: int = 15
    face_points: int = 15
    # Area: (points when no wish, band 1 upper, band 1 points, band 2 upper, band 2 points).
    area_no_wish_points: int = 5
    area_bands: tuple[tuple[int, int], ...] = ((2, 10), (5, 5))
    # Bedrooms as (enough, too few, unknown).
    rooms_points: tuple[int, int, int] = (10, 0, 5)

    weights: tuple[Decimal, Decimal] = field(default=(Decimal("0.7"), Decimal("0.3")))

    @property
    def run_date(self) -> str:
        return self.run_ts[:10]

    @property
    def run_year(self) -> int:
        return int(self.run_ts[:4])

    def with_(self, **changes) -> "MatchConfig":
        return replace(self, **changes)


DEFAULT_MATCH_CONFIG = MatchConfig()
