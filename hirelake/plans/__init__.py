"""End-to-end jobs: reports, CSV migration, insert batches, backup and restore."""
