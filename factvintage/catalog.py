"""Registry of built-in queries by name. Each takes a SparkSession and an input directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from factvintage.analyses import queries as analyses
from factvintage.learning import queries as learning
from factvintage.models import queries as models
from factvintage.plans import queries as plans
from factvintage.quality import queries as quality
from factvintage.sources import queries as sources
from factvintage.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sources, quality, models, analyses, learning, plans, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
