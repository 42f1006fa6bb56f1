"""Analysis and capture settings.

Every threshold the analyses use lives here as a field of a frozen dataclass, so a
caller can run a variant (for instance a 12 V fleet with a lower voltage floor)
without touching operator code. Defaults are the standard settings.
"""

from __future__ import annotations

from dataclasses import dataclass

# Metres-per-second to knots factor used by both analysis profiles.
MS_TO_KNOTS = 1.94384

# Nautical mile in metres.
NAUTICAL_MILE_M = 1852.0


@dataclass(frozen=True)
class AnnotatedProfile:
    """The annotated profile: every row is kept, bad readings are flagged.

    Voltage and current bounds are inclusive; a leg longer than ``max_leg_nm`` counts as
    zero; an interval counts towards the hour meters when ``0 < dt <= max_interval_s``.
    """

    min_voltage: float = 45.0
    max_voltage: float = 70.0
    min_current: float = -300.0
    max_current: float = 300.0
    max_speed_knots: float = 12.0
    max_power_w: float = 11000.0
    idle_current_a: float = -0.5
    max_leg_nm: float = 0.1
    max_interval_s: float = 61.0
    battery_ah: float = 300.0
    min_bin_rows: int = 3


@dataclass(frozen=True)
class MotoringProfile:
    """The motoring profile: rows that are not engine operation are dropped."""

    max_speed_knots: float = 8.0
    min_draw_a: float = 0.3
    max_power_w: float = 11000.0
    moving_knots: float = 0.5
    max_efficiency: float = 2000.0
    max_gap_s: float = 300.0
    nominal_voltage: float = 24.0
    histogram_bins: int = 50
    band_width_knots: float = 2.0
    # Multiplier applied to every geodesic leg. 1.0 gives true nautical miles.
    distance_scale: float = 1.0


# Speed bands of the motoring report: (order, name, lower knots, upper knots), lower edge
# included, upper edge excluded.
SPEED_BANDS = (
    (0, "very_slow", 0.0, 2.0),
    (1, "slow", 2.0, 4.0),
    (2, "medium", 4.0, 6.0),
    (3, "fast", 6.0, 8.0),
)


@dataclass(frozen=True)
class ProfilerConfig:
    """Current-draw profiler: rows at or below ``engine_current_a`` are engine-level draw."""

    engine_current_a: float = -2.0
    first_files: int = 5


@dataclass(frozen=True)
class CaptureConfig:
    """Capture job: bus traffic to throttled snapshot rows.

    ``min_interval_s`` is the snapshot tick; ``max_interval_s`` the heartbeat period.
    Names starting with one of ``ignored_prefixes`` are never followed.
    """

    min_interval_s: float = 1.0
    max_interval_s: float = 60.0
    ignored_prefixes: tuple[str, ...] = ("net.fleetbus.battery.ttyUSB0",)
    # Services that carry no /DeviceInstance and are always instance 0.
    instance_zero_names: tuple[str, ...] = ("net.fleetbus.settings", "net.fleetbus.platform")
    instance_zero_prefixes: tuple[str, ...] = ("net.fleetbus.canbus.",)
    retention_days: int = 30

    def __post_init__(self) -> None:
        if not (0.1 < self.min_interval_s < self.max_interval_s <= 600):
            raise ValueError(
                "intervals must satisfy 0.1 < min_interval_s < max_interval_s <= 600, "
                f"got {self.min_interval_s} and {self.max_interval_s}"
            )


# Sensor codes in the order the daily CSV logs write them.
SENSOR_CODES = ("soc", "voltage", "current", "gps_lat", "gps_lon", "gps_speed")

# Columns a log file must name to be analysed.
REQUIRED_LOG_COLUMNS = ("timestamp",) + SENSOR_CODES
