"""Readers with declared schemas, a versioned table store and flat extracts."""
