"""Outputs: the lake layout, snapshot and manifest writes, file-system metadata operations."""
