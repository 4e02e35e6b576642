"""Rule and cleaning parameters.

Every enforcement rule takes its thresholds from these frozen dataclasses, so a
site with other signal timings or limits passes its own instance instead of
editing code. The defaults are the values the enforcement rules were written for.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SignalTiming:
    """One fixed signal cycle, in whole seconds, in the order Green, Red, Yellow."""

    green: int = 45
    red: int = 40
    yellow: int = 5

    @property
    def cycle(self) -> int:
        return self.green + self.red + self.yellow


# Offence labels in ticket order, and the text that joins them into a ticket.
RED_LIGHT_LABEL = "Red Light Violation"
YELLOW_LIGHT_LABEL = "Unsafe Yellow Crossing"
SPEEDING_LABEL = "Speed Limit Violation"
SEATBELT_LABEL = "Seatbelt Violation"
RECKLESS_LABEL = "Reckless Driving (Anomaly)"
TICKET_SEPARATOR = " | "


@dataclass(frozen=True)
class EnforcementRules:
    """Thresholds and vehicle classes used by the passage rules."""

    signal: SignalTiming = SignalTiming()
    # Local clock of the enforced road network; daylight saving is followed.
    time_zone: str = "Africa/Cairo"
    # Local weekend days, Monday = 0 ... Sunday = 6 (Friday and Saturday).
    weekend_days: tuple[int, ...] = (4, 5)
    # Evening rush hour on working days, local hours [start, end).
    rush_hour_start: int = 16
    rush_hour_end: int = 20
    # Vehicle types that are emergency vehicles, and types that carry no seatbelts.
    emergency_types: tuple[str, ...] = ("Ambulance", "Fire Truck", "Police")
    beltless_types: tuple[str, ...] = ("Motorcycle", "Bicycle", "Scooter")
    # Lanes that exist on every site; any other lane number is a sensor fault.
    lanes: tuple[int, ...] = (1, 2, 3)
    # Crossing on red is an offence above this speed (km/h, strictly greater).
    red_light_min_speed: float = 5.0
    # Crossing on yellow is an offence at or above this speed (km/h).
    yellow_light_min_speed: float = 30.0
    # Posted limit used where a passage carries none.
    default_speed_limit: int = 80
    # Radar readings at or above this speed are implausible: never speeding, always a fault.
    implausible_speed: float = 200.0
    # Exact speeds that mark reckless driving.
    reckless_speeds: tuple[float, ...] = (120.0, 300.0)


@dataclass(frozen=True)
class CleaningRules:
    """What the enforcement stream keeps as a valid reading."""

    min_speed: float = 0.0   # inclusive
    max_speed: float = 300.0  # exclusive


@dataclass(frozen=True)
class SummaryWindow:
    """Tumbling event-time window of the traffic summary."""

    duration: str = "5 minutes"
    # "right": (start, end], stamped by its end; "left": [start, end).
    closed: str = "right"


DEFAULT_RULES = EnforcementRules()
DEFAULT_CLEANING = CleaningRules()
DEFAULT_WINDOW = SummaryWindow()

# Newest non-empty files a dashboard snapshot reads from each container.
SNAPSHOT_FILES = {"violations": 10, "output": 2}
