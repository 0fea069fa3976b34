"""End-to-end jobs: the offline catalogue build and table-at-a-time serving."""
