"""Writers of the fact table, the location table and CSV exports."""
