"""Data I/O: declared schemas, export files, datasets, catalog tables and the shared scratch directory."""
