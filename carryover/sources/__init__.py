"""Where rows come from and where they go."""

from carryover.sources.tables import (CatalogTables, FrameTables, JdbcTables, ParquetTables,
                                      TableSource)
from carryover.sources.targets import JdbcTarget, KeyedTarget, ParquetTarget, TableTarget, Target

__all__ = [
    "TableSource", "ParquetTables", "FrameTables", "CatalogTables", "JdbcTables",
    "Target", "ParquetTarget", "TableTarget", "JdbcTarget",
]
