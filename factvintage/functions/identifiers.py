"""Column expressions for surrogate keys, CIKs and form types."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, length, lit, lpad

CIK_WIDTH = 10

# Annual and quarterly reports and their amendments; no other form is loaded into the warehouse.
PERIODIC_FORMS = ("10-K", "10-K/A", "10-Q", "10-Q/A")


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns joined by '|'. Nulls become '' to preserve positions."""
    string_exprs = ", ".join(
        f"coalesce(cast({name} AS string), '')" for name in columns
    )
    return expr(f"md5(concat_ws('|', {string_exprs}))")


def pad_cik(cik: Column) -> Column:
    """Format a CIK as a zero-padded string. Values longer than ``CIK_WIDTH`` are not truncated."""
    cik_string = cik.cast("string")
    return lpad(cik_string, greatest(length(cik_string), lit(CIK_WIDTH)), "0")


def is_annual_report(form: Column) -> Column:
    """Return whether the form is any 10-K variant."""
    return form.startswith("10-K")


def is_amendment(form: Column) -> Column:
    """Return whether the form amends an earlier filing."""
    return form.endswith("/A")
