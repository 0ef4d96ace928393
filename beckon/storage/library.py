"""Distribute this library to executors, for jobs whose Python functions need to import it there."""

import io
import threading
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from beckon.storage import files
from beckon.storage.scratch import make_unique_path

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's modules and distribute them to executors via the shared folder, once per application."""
    with _lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_modules(archive, resources.files("beckon"), "beckon")
        staging_dir = make_unique_path(spark, "library")
        files.make_temporary_folder(spark, staging_dir)
        zip_path = f"{staging_dir}/beckon-for-tasks.zip"
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def _add_modules(archive: zipfile.ZipFile, package: Traversable, prefix: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
