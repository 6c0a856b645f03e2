"""Distribute this package to executors, so their Python workers can import it without having it installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from basketloom.sources.storage import Folder, scratch_root

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it via shared storage, once per application.

    Does nothing if the package was already provided through `--py-files`.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in _PACKAGE_DIR.rglob("*.py"):
            archive.write(file, file.relative_to(_PACKAGE_DIR.parent))
    folder = Folder(spark, scratch_root(spark).make_subfolder("code", until_exit=True))
    archive_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.write_note(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.address()}/{archive_name}")
    _shipped_contexts.add(spark.sparkContext)
