"""Atomic writes using plain Spark output directories.

Each write goes to a new numbered directory and is committed once Spark creates its ``_SUCCESS``
marker. Readers never see partial writes, and an interrupted job needs no rollback. The protocol
uses no renames or deletes, so it is also safe on object stores. Each location supports only one
writer at a time.
"""

import re
import uuid
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from factvintage.session import resolve_hadoop_path, releasing_shuffles

_FOLDER_NAME = re.compile(r"/((\d+)\.(\w+)\.([\w-]+)\.[0-9a-f]+)(?:,|}$)")


class Commit(NamedTuple):
    """A committed write. The label identifies the run or batch that produced it."""

    number: int
    kind: str
    label: str
    path: str


def new_label() -> str:
    """Generate a unique label for a write."""
    return uuid.uuid4().hex[:12]


def list_commits(spark: SparkSession, location: str) -> list[Commit]:
    """Return the commits at a location, oldest first, using a single directory listing.

    A commit number is reused until an attempt succeeds, so ``_SUCCESS`` markers only need to be
    checked for the latest number and for numbers with multiple attempts.
    """
    file_system, pattern = resolve_hadoop_path(spark, f"{location}/[0-9]*.*.*.*")
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(pattern)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    attempts = [
        Commit(int(number), kind, label, f"{location}/{name}")
        for name, number, kind, label in _FOLDER_NAME.findall(listing)
    ]
    attempt_counts = Counter(attempt.number for attempt in attempts)

    def is_committed(attempt: Commit) -> bool:
        if attempt_counts[attempt.number] == 1 and attempt.number + 1 in attempt_counts:
            return True
        return file_system.exists(
            resolve_hadoop_path(spark, f"{attempt.path}/_SUCCESS")[1]
        )

    return sorted(filter(is_committed, attempts))


def write_commit(
    spark: SparkSession, location: str, kind: str, label: str, writer: DataFrameWriter
) -> Commit:
    """Save a configured writer's output to the location's next commit directory."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
        raise ValueError(
            f"A run or batch label takes letters, digits, '_' and '-', not {label!r}"
        )
    number = (
        max((commit.number for commit in list_commits(spark, location)), default=0) + 1
    )
    path = f"{location}/{number:06d}.{kind}.{label}.{new_label()}"
    with releasing_shuffles(spark):
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            path
        )
    return Commit(number, kind, label, path)
