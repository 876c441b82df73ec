"""Searching a large table for a few odd groups without shuffling its keys.

A first pass groups by a 64-bit hash of the keys and names the suspect hashes. The exact test then
runs on their rows alone, so a collision costs a few more rows there and changes no result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from factvintage.operators.joins import fits_broadcast
from factvintage.session import set_aside

GROUP_HASH = "_group_hash"

_BYTES_PER_HASH = 16


def group_hash(keys: Sequence[str]) -> Column:
    """The ``GROUP_HASH`` of a row's group."""
    return xxhash64(*keys).alias(GROUP_HASH)


def suspect_rows(
    rows: DataFrame, keys: Sequence[str], suspects: DataFrame
) -> DataFrame:
    """All rows of the groups whose ``GROUP_HASH`` occurs in ``suspects``. This runs jobs."""
    hashes = set_aside(suspects.select(GROUP_HASH))
    if not (count := hashes.count()):
        return rows.limit(0)
    if fits_broadcast(hashes, count * _BYTES_PER_HASH):
        hashes = broadcast(hashes)
    return rows.join(hashes, xxhash64(*keys) == col(GROUP_HASH), "semi")
