"""Feed sources (landing tables, text folders) and sinks (tables, report folders)."""
