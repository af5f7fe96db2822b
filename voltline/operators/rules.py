"""Row predicates and routing of readings, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAG_PREFIX = "#"
LOW_VOLTAGE = 3.0


def is_flagged(id_col: Column, prefix: str = FLAG_PREFIX) -> Column:
    """Payload id starts with the flag prefix (exact, no trimming or case folding)."""
    return id_col.startswith(prefix)


def flagged(rows: DataFrame, prefix: str = FLAG_PREFIX) -> DataFrame:
    return rows.filter(is_flagged(F.col("id"), prefix))


def is_low_voltage(voltage: Column, threshold: float = LOW_VOLTAGE) -> Column:
    """Strictly below the threshold; NaN is never below."""
    return voltage < F.lit(threshold)


def low_voltage(rows: DataFrame, threshold: float = LOW_VOLTAGE) -> DataFrame:
    return rows.filter(is_low_voltage(F.col("voltage"), threshold))


def branch_label(listed: Column, valid: str = "valid", invalid: str = "invalid") -> Column:
    """The first matching branch wins: listed readings are valid, the rest invalid."""
    return F.when(listed, F.lit(valid)).otherwise(F.lit(invalid))


# Temperatures a probe reports when it fails rather than measures: -127.0 when
# it is disconnected and 85.0 when it was reset before a conversion finished.
FAULT_TEMPERATURES = {-127.0: "probe_disconnected", 85.0: "power_on_reset"}


def fault_kind(temperature: Column) -> Column:
    """The kind of probe fault a temperature signals, or null for a measurement."""
    kind = F.lit(None).cast("string")
    for value, name in FAULT_TEMPERATURES.items():
        kind = F.when(temperature == F.lit(value), F.lit(name)).otherwise(kind)
    return kind
