"""Distribute this package to executors so that Python tasks can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from dialgraph.sources.files import Files
from dialgraph.sources.workspace import new_folder

_ARCHIVE = "dialgraph-tasks.zip"
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and send it to executors, which may not have it, once per application."""
    sc = spark.sparkContext
    root = Path(__file__).parent
    if not root.is_dir():
        # The package was imported from an archive that the launcher has already distributed.
        return
    with _SHIP_LOCK:
        if any(url.endswith(_ARCHIVE) for url in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(root.rglob("*.py")):
                archive.writestr(
                    source.relative_to(root.parent).as_posix(), source.read_bytes()
                )
        archive_path = f"{new_folder(spark, 'code')}/{_ARCHIVE}"
        fs = Files(spark, archive_path)
        fs.write_bytes(archive_path, buffer.getvalue())
        sc.addPyFile(fs.url(archive_path))
