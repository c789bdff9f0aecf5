"""Makes this package importable in Python workers, wherever the application was started."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from judgeworks.runtime.filesystem import write_new_file
from judgeworks.runtime.scratch import create_app_temp_dir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-shipped.zip"
# Spark rejects a second file with the same name, so prevent two threads from both adding the zip.
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors, once per application.

    No-op if the package was imported from an archive, which ``--py-files`` has already shipped.
    """
    sc = spark.sparkContext
    with _lock:
        if _PACKAGE_DIR.is_dir() and not any(
            uri.endswith(_ARCHIVE_NAME) for uri in sc.listFiles
        ):
            path = f"{create_app_temp_dir(spark, 'package')}/{_ARCHIVE_NAME}"
            write_new_file(spark, path, _build_package_zip())
            sc.addPyFile(path)


def _build_package_zip() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
