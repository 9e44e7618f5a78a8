"""Multi-step jobs: reports that write tables, incremental merges, lineage cuts."""
