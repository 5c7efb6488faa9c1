"""Writers for files, tables and databases."""
