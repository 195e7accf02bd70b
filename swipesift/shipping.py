"""Distribute the library to executors that do not have it installed."""

import io
import threading
import uuid
import zipfile
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from swipesift.sources import files
from swipesift.sources.workspace import prepare_shared_folder

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the zipped library source to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, package_files(__package__), __package__)
        path = f"{prepare_shared_folder(spark)}/swipesift-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
