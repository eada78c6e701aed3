"""Writers: table creation, whole-table replacement, per-tenant overwrite, appends."""
