"""Entry points that run each stream over the available input files and return its output table.

Rerunning with the same ``output`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from factvintage.models.lineage import Lineage
from factvintage.sources.inputs import Inputs
from factvintage.sources.warehouse import Warehouse
from factvintage.streaming import revisions, serving
