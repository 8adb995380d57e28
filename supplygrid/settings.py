"""Job settings shared by the batch and streaming jobs.

Every knob of the supply and demand job is a keyword argument here rather than a
command-line option, so a job is a plain function of a session, its inputs and a
``JobSettings`` value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Feed name -> event type that a message on that feed must carry, compared exactly.
EVENT_TYPES = {
    "driver": "DriverStatusChanged",
    "passenger": "driver_requested",
    "trip": "trip_created",
}

# Feed name -> archive folder of that family.
ARCHIVE_FOLDERS = {
    "driver": "driver-events",
    "passenger": "passenger-events",
    "trip": "trip-events",
}

# Column names of the stored supply and demand table, in stored order.
HISTORY_COLUMNS = [
    "INSERTION_TIME",
    "TIMESTAMP",
    "CELL_ID",
    "VEHICLE_MODEL",
    "FREE_DRIVER_COUNT",
    "APP_OPEN_COUNT_ZERO_VEHICLES",
    "APP_OPEN_COUNT_NONZERO_VEHICLES",
    "TRIP_REQUEST_COUNT",
    "DEMAND",
    "SUPPLY",
]

COUNT_COLUMNS = [
    "FREE_DRIVER_COUNT",
    "APP_OPEN_COUNT_ZERO_VEHICLES",
    "APP_OPEN_COUNT_NONZERO_VEHICLES",
    "TRIP_REQUEST_COUNT",
]

KEY_COLUMNS = ["TIMESTAMP", "CELL_ID", "VEHICLE_MODEL"]

SNAPSHOT_COLUMNS = KEY_COLUMNS + COUNT_COLUMNS + ["DEMAND", "SUPPLY"]


@dataclass(frozen=True)
class JobSettings:
    """Parameters of the supply and demand job.

    window_seconds  size of both the time bucket and the arrival window.
    cell_level      S2 level of the map cells that key the metrics.
    utc_offset_minutes  offset of the service's wall clock from UTC; passenger and
                    trip epoch times are shown in it, driver times are already in it.
    default_ratio   ratio used for cells that have no stored ratio.
    """

    window_seconds: int = 300
    cell_level: int = 15
    utc_offset_minutes: int = 330
    default_ratio: float = 1.0
    event_types: dict = field(default_factory=lambda: dict(EVENT_TYPES))
    archive_folders: dict = field(default_factory=lambda: dict(ARCHIVE_FOLDERS))

    @property
    def utc_offset_seconds(self) -> int:
        return self.utc_offset_minutes * 60


DEFAULT_SETTINGS = JobSettings()
