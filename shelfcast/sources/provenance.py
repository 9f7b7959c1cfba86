"""Track the provenance of an output folder so that resuming never mixes results from two runs."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfcast.settings import Settings
from shelfcast.sources.location import Location


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the files' paths, sizes and modification times without reading their contents."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    combined_hash = F.zeroifnull(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    )
    return files_df.agg(F.format_string("%016x", combined_hash)).first()[0]


def record_or_verify_provenance(
    folder: Location, input_paths: Sequence[str], settings: Settings | None = None
) -> None:
    """Record the run's input fingerprint and settings, or raise if an existing record differs."""
    settings_dict = settings and settings.to_dict()
    provenance = {
        "input": fingerprint(folder.spark, input_paths),
        "settings": settings_dict,
    }
    provenance_json = json.dumps(provenance, indent=2)
    provenance_file = folder / "run.json"
    if not provenance_file.exists():
        provenance_file.write_text(provenance_json)
    elif provenance_file.read_text() != provenance_json:
        raise ValueError(
            f"{folder.path} belongs to a run with other input files or settings"
        )
