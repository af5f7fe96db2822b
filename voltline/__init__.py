"""voltline: sensor telemetry jobs on Spark.

Decode keyed sensor readings from topic dumps or streams, raise low-voltage
alerts, keep allow-list tables of sensor ids, validate readings against them
(also as they change over time), and average temperatures over hopping
event-time windows with no grace for late readings.
"""

__all__ = ["config", "schemas"]
