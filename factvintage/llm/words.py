"""Word tokenization and shingling. Words are delimited by ASCII whitespace."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

_SHINGLE_SEED = 42
_PART_BYTES = 1 << 18
_SPACE = re.compile(rb"\s")


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 for tokenizing with ``bytes.split``. Null becomes empty bytes."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning zero for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def hash_shingles(text: bytes, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all space-joined word shingles, in bounded chunks.

    Text with fewer than ``shingle_size`` words is a single shingle. Text with no words has none.
    """
    words, start, is_short = [], 0, True
    while start < len(text):
        separator = _SPACE.search(text, start + _PART_BYTES)
        end = separator.end() if separator else len(text)
        words += text[start:end].split()
        start = end
        n_shingles = len(words) - shingle_size + 1
        if n_shingles > 0:
            shingles = map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
            )
            hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED))
            yield np.fromiter(hashes, np.uint64, n_shingles)
            words, is_short = words[n_shingles:], False
    if is_short and words:
        yield np.array(
            [xxhash.xxh64_intdigest(b" ".join(words), _SHINGLE_SEED)], np.uint64
        )
