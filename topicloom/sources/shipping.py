"""Make this package importable in Python workers.

Python code that runs inside tasks (pandas UDFs, ``mapInPandas``) refers to
functions of this package by module path, so the workers must be able to
import it. A job submitted with ``--py-files`` already ships it; otherwise the
package is zipped in memory once per Spark application, written through the
Hadoop file system API into the session's shared folder (local or
distributed), and added with ``addPyFile``.
"""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import SparkSession

from topicloom.sources import storage

_SHIPPED: set[str] = set()


def _package_zip() -> bytes:
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for base, dirs, files in os.walk(pkg_dir):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for f in sorted(files):
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, root))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    target = storage.new_folder(spark, "pyfiles") + "/topicloom.zip"
    storage.write_file(spark, target, _package_zip())
    sc.addPyFile(target)
    _SHIPPED.add(app)
