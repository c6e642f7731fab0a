"""Output storage: shared folders, scratch tables and atomically replaced tables."""
