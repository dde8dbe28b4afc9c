"""What Python workers need: this package, and objects made once in each of them."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

import emporium

BATCH_CONF, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 2500

_SHIPPED: set[str] = set()
_MADE: dict[str, Any] = {}


def ship_package(spark: SparkSession) -> None:
    """Send the package to the session's Python workers, once for each application.

    Needed where it is not installed on the executors; harmless where it is. Texts are long, so Arrow
    batches are also held to ``BATCH_ROWS`` rows, unless the session asks for fewer.
    """
    if int(spark.conf.get(BATCH_CONF)) > BATCH_ROWS:
        spark.conf.set(BATCH_CONF, BATCH_ROWS)
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        root = Path(emporium.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='emporium-package-')}/emporium", "zip", root.parent, root.name)
        context.addPyFile(archive)
        _SHIPPED.add(context.applicationId)


def made_once(key: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returned for this key in this worker; only the last two keys are remembered."""
    if key not in _MADE:
        while len(_MADE) > 1:
            del _MADE[next(iter(_MADE))]
        _MADE[key] = make()
    return _MADE[key]
