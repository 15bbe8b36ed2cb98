"""Writers: verified Parquet tables, report folders, CSV and JSON exports, appends."""
