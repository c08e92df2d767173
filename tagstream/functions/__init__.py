"""Column expressions for timestamps, JSON payloads, tags, text and deterministic random values."""
