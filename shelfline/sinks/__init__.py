"""Writers for CSV exports, partitioned tables, tables written per batch and run reports."""
