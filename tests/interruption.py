"""Fault injection for simulating a job crash on a specific table write."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from factvintage.sources import stored_table
from factvintage.sources.commits import write_commit


class SimulatedFailure(Exception):
    """Raised to simulate a job crash."""


def fail_on_write(table_name: str) -> AbstractContextManager:
    """Return a context manager in which writes to ``table_name`` raise ``SimulatedFailure``."""

    def write_or_fail(spark, location, *args):
        if location.endswith(f"/{table_name}"):
            raise SimulatedFailure(table_name)
        return write_commit(spark, location, *args)

    return patch.object(stored_table, "write_commit", write_or_fail)
