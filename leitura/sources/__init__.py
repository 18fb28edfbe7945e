"""Readers, writers and catalog registration for Parquet tables."""

from leitura.sources.workspace import run_dir, shared_dir
from leitura.sources.tables import read_table, source_scan
from leitura.sources.writers import (
    replace_table,
    write_bronze,
    write_clustered,
    write_flat,
    write_partitioned,
)
from leitura.sources.catalog import ensure_database, register_external

__all__ = [
    "ensure_database",
    "read_table",
    "register_external",
    "replace_table",
    "run_dir",
    "shared_dir",
    "source_scan",
    "write_bronze",
    "write_clustered",
    "write_flat",
    "write_partitioned",
]
