"""Writers: partitioned tables with per-snapshot replacement, JSON reports, CSV exports, publishing."""
