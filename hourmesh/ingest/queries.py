"""Flatten and merge queries over the tables in a data directory.

Functions that write data take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`, and return the data read back from it.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from hourmesh.config import AIR_QUALITY, DEFAULTS, WEATHER, Settings, Source
from hourmesh.ingest.conform import cast_to_store_types
from hourmesh.schemas import (
    FACT_KEY,
    RESPONSE_KEY,
    prepend_columns,
    fact_schema,
    load_schema,
)
from hourmesh.session import materialize, new_scratch_path
from hourmesh.sources.tables import TableSource, Tables, open_tables
from hourmesh.storage.table import Table
from hourmesh.storage.warehouse import csv_dataset, fact_table, from_csv_names

logger = logging.getLogger(__name__)
