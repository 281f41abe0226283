"""Sources: landing tables, CSV and JSON loading, whole-file acceptance, table sinks."""
