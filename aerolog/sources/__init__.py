"""Readers and writers of the telemetry tables."""

from aerolog.sources.tables import (
    read_table, read_requests, read_samples, scan_readings, read_nodes, read_remap,
    read_node_state, table_path,
)

__all__ = [
    "read_table", "read_requests", "read_samples", "scan_readings", "read_nodes", "read_remap",
    "read_node_state", "table_path",
    
]
