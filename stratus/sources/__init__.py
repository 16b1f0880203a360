"""Table sources and sinks: Parquet tables under declared schemas, a store that loads append to, CSV export."""
