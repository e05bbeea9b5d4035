"""End-to-end jobs built from each source's settings."""
