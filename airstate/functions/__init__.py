"""Column expressions shared by the operators. All are built-in Spark expressions."""

from airstate.functions.columns import (
    callsign_and_position_present,
    cleaned_predicate,
    complete_position_and_country,
    haversine_km,
    not_nan,
    valid_position,
    velocity_kmh,
)
from airstate.functions.timefmt import (
    epoch_to_snapshot_id,
    snapshot_day,
    snapshot_epoch,
    snapshot_hour,
    snapshot_month,
)

__all__ = [
    "callsign_and_position_present",
    "cleaned_predicate",
    "complete_position_and_country",
    "haversine_km",
    "not_nan",
    "valid_position",
    "velocity_kmh",
    "epoch_to_snapshot_id",
    "snapshot_day",
    "snapshot_epoch",
    "snapshot_hour",
    "snapshot_month",
]
