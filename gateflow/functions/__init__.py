"""Column expressions shared by the operators (all JVM-side built-ins)."""

from gateflow.functions.events import (ENTRY, EXIT, direction, is_entry, is_exit,
                                       is_plated, is_vehicle)
from gateflow.functions.numbers import percent_change, round_half_away

__all__ = ["ENTRY", "EXIT", "direction", "is_entry", "is_exit", "is_plated",
           "is_vehicle", "percent_change", "round_half_away"]
