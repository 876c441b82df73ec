"""Helpers for comparing Spark results with the library's cross-check SQL."""

from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Round to this many significant digits to tolerate differences in the order of float operations.
_DIGITS = 11


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB, registering each Parquet table in ``data_dir`` as a view."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, counting duplicates and ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    columns = ", ".join(
        (
            f"printf('%.{_DIGITS}g', \"{field.name}\" + 0.0)"
            if pa.types.is_floating(field.type)
            else f'"{field.name}"'
        )
        for field in actual_table.schema
    )
    with duckdb.connect() as connection:
        connection.register("got", actual_table)
        connection.register("wanted", expected_table)
        unexpected, missing = (
            connection.sql(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} ORDER BY ALL"
            ).fetchall()
            for left, right in (("got", "wanted"), ("wanted", "got"))
        )
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows such as {unexpected[:3]}; "
        f"{len(missing)} missing rows such as {missing[:3]}"
    )
