"""Column helpers: JSON on VARIANT, session-zone-free time, content hashes."""
