"""Input table schemas and readers for files, catalogs and streams."""
