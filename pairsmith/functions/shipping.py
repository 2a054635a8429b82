"""Make this package importable by the Python workers of a session.

Python UDFs and ``mapInArrow`` functions refer to code in this package, and
executors unpickle them by importing it. When the package is not installed
on the cluster, it is zipped once per application and added with
``SparkContext.addPyFile``, which ships it to every executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _zip_package() -> str:
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    base = os.path.dirname(package_dir)
    handle, path = tempfile.mkstemp(prefix="pairsmith-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, base))
    return path


def ship_package(spark: SparkSession) -> None:
    """Add this package to the session's Python path on executors, once."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    sc.addPyFile(_zip_package())
    _SHIPPED.add(app)
