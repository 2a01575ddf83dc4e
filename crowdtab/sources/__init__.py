"""Readers and writers: databases, table directories, message logs, the warehouse and CSV exports."""
