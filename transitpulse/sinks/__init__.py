"""Writers for tables, raw zone files, summary messages and time-series points."""
