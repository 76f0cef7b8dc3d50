"""Makes this package importable in the executors' Python workers."""

import io
import os
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from erapanel.runtime import files
from erapanel.runtime.workspace import is_single_machine, new_scratch_path

_PACKAGE = Path(__file__).resolve().parents[1]

_lock = threading.Lock()
_supplied_applications: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package available to Python workers, once per application.

    Local mode extends the workers' `PYTHONPATH`, while a cluster receives a zip archive. If the
    package was itself imported from an archive, `--py-files` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _supplied_applications or not _PACKAGE.is_dir():
            return
        if is_single_machine(spark):
            paths = filter(
                None, [sc.environment.get("PYTHONPATH"), str(_PACKAGE.parent)]
            )
            sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
        else:
            sc.addPyFile(_write_archive(spark))
        _supplied_applications.add(sc.applicationId)


def _write_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}/{_PACKAGE.name}-sources.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    return path
