"""Sources and sinks: topic folders (Parquet or Kafka) and side tables."""
