"""Incremental loads. Each one processes the data that arrived since its checkpoint, then stops."""
