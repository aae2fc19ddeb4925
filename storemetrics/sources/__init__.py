"""Source tables: loading, schema checks and data-quality checks."""

from storemetrics.sources.loader import (
    CatalogTable,
    JdbcTable,
    ParquetFiles,
    SourceSchemaError,
    conform,
    load_folder,
    load_tables,
    parquet_locations,
    read_jdbc,
    table_row_counts,
)

__all__ = [
    "CatalogTable",
    "JdbcTable",
    "ParquetFiles",
    "SourceSchemaError",
    "conform",
    "load_folder",
    "load_tables",
    "parquet_locations",
    "read_jdbc",
    "table_row_counts",
]
