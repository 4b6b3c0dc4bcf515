"""Small lookup tables embedded in a query plan as literals."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or dict, avoiding the per-element JVM calls of ``lit``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
