"""Distribute the package to executors for operators that run Python inside tasks."""

from __future__ import annotations

import io
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

import waypost
from waypost.workspace import make_temp_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and distribute it to executors through shared storage, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(waypost.__file__).parent
    sc = spark.sparkContext
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{make_temp_path(spark, 'library')}.zip"
    )
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.create(path, False)
    stream.write(buffer.getvalue())
    stream.close()
    sc.addPyFile(fs.makeQualified(path).toUri().toString())
    _shipped_contexts.add(sc)
