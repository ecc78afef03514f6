"""End-to-end jobs: the incremental daily run, its store, and the named quarter-close jobs."""
