"""Notes: small metadata files stored alongside the data that survive interrupted writes."""

import zlib

from pyspark.sql import SparkSession

from footfall.sinks import files

# Each note is stored as two versioned, checksummed files, and a write replaces the older one.
_NUM_COPIES = 2


def read_note(spark: SparkSession, path: str) -> str:
    """Return the latest valid version of a note, or an empty string if there is none."""
    return _read_latest_version(spark, path)[1]


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a new version of a note."""
    version = _read_latest_version(spark, path)[0] + 1
    body = f"{version}\n{text}"
    files.write_text(
        spark, f"{path}.{version % _NUM_COPIES}", f"{_checksum(body)}\n{body}"
    )


def _read_latest_version(spark: SparkSession, path: str) -> tuple[int, str]:
    versions = [(0, "")]
    for copy_index in range(_NUM_COPIES):
        checksum, _, body = files.read_text(spark, f"{path}.{copy_index}").partition(
            "\n"
        )
        if checksum == _checksum(body):
            version, _, text = body.partition("\n")
            versions.append((int(version), text))
    return max(versions)


def _checksum(body: str) -> str:
    return f"{zlib.crc32(body.encode(), 1):08x}"
