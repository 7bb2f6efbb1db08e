"""Column expressions: UTC time, strict JSON, raw-zone paths and line protocol."""
