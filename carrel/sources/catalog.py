"""Register a library's tables in the Spark SQL catalog."""

import re
from uuid import NAMESPACE_URL, uuid5

from carrel.sources.library import Library
from carrel.sources.schemas import STORED_SCHEMAS, to_ddl, sql_text

# The union view that backs the four per-table views in a registered database.
_STATE_VIEW = "library_state"


def get_default_database(library: Library) -> str:
    """Return a deterministic database name derived from the library's folder."""
    return f"library_{uuid5(NAMESPACE_URL, library.folder).hex[:12]}"


def create_library(library: Library, database: str) -> None:
    """Create the database and its four tables if missing, and point them at this snapshot.

    Each table must have just been written in full, so that it occupies a single folder. The tables
    are external, so dropping them deletes no data.
    """
    sql = library.spark.sql
    _prepare_database(library, database, "EXTERNAL")
    for name in STORED_SCHEMAS:
        table = library.locate(name)
        (location,) = map(sql_text, table.folders)
        sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({table.schema})"
            f" USING parquet LOCATION {location}"
        )
        sql(f"ALTER TABLE {database}.{name} SET LOCATION {location}")


def register_database(library: Library, database: str) -> None:
    """Expose this snapshot's four tables as views in a new or existing database.

    Spark can change the location of only one table at a time, and only to a single folder. Each
    table is therefore a typed view over a shared union view, and replacing that view switches all
    four at once. Each view scans only its own files.
    """
    sql = library.spark.sql
    missing_views = _prepare_database(library, database, "VIEW")
    selects = (
        query
        for name in STORED_SCHEMAS
        for query in _build_union_selects(library, name)
    )
    sql(
        f"CREATE OR REPLACE VIEW {database}.{_STATE_VIEW} AS {' UNION ALL '.join(selects)}"
    )
    for name in missing_views:
        sql(
            f"CREATE VIEW IF NOT EXISTS {database}.{name} AS"
            f" SELECT {name}.* FROM {database}.{_STATE_VIEW} WHERE table_name = '{name}'"
        )


def register_views(library: Library) -> None:
    """Register the four stored tables of any snapshot as session-scoped temporary views."""
    for name in STORED_SCHEMAS:
        library.table(name).createOrReplaceTempView(name)


def _prepare_database(library: Library, database: str, expected_type: str) -> list[str]:
    """Create the database if missing, drop entries of the wrong type, and return the names to create."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
        raise ValueError(f"{database!r} is not a plain SQL name")
    spark = library.spark
    # Use a dedicated location, because dropping a database deletes its folder.
    location = sql_text(f"{library.folder}/_database")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")

    # Use SHOW VIEWS, because looking up a view by name would open all of its underlying files.
    views = spark.sql(f"SHOW VIEWS IN {database}").collect()
    table_types = {view.viewName: "VIEW" for view in views if not view.isTemporary}
    for name in STORED_SCHEMAS.keys() - table_types.keys():
        if spark.catalog.tableExists(f"{database}.{name}"):
            table_types[name] = spark.catalog.getTable(f"{database}.{name}").tableType
    if "MANAGED" in table_types.values():
        raise ValueError(
            f"{database} has managed tables of these names, which hold their own data"
        )
    names_to_create = [
        name for name in STORED_SCHEMAS if table_types.get(name) != expected_type
    ]
    for name in table_types.keys() & names_to_create:
        spark.sql(
            f"DROP {'VIEW' if table_types[name] == 'VIEW' else 'TABLE'} {database}.{name}"
        )
    return names_to_create


def _build_union_selects(library: Library, name: str) -> list[str]:
    """Build SELECTs that return a table's rows as a struct column, with nulls for the other tables."""

    def build_select(row_expr: str, source: str) -> str:
        projections = (
            f"CAST({row_expr if table == name else 'NULL'} AS struct<{to_ddl(columns)}>) AS {table}"
            for table, columns in STORED_SCHEMAS.items()
        )
        return f"SELECT '{name}' AS table_name, {', '.join(projections)} {source}"

    # Read folders from the same write with a single glob pattern.
    subfolders: dict[str, list[str]] = {}
    for parent, _, child in (
        folder.rpartition("/") for folder in library.locate(name).folders
    ):
        subfolders.setdefault(parent, []).append(child)
    globs = [
        f"{parent}/{{{','.join(children)}}}" for parent, children in subfolders.items()
    ]
    struct_expr = f"struct({', '.join(STORED_SCHEMAS[name])})"
    selects = [
        build_select(struct_expr, f"FROM parquet.`{glob.replace('`', '``')}`")
        for glob in globs
    ]
    return selects or [build_select("NULL", "WHERE false")]
