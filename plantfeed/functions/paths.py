"""Build and parse the storage paths of hourly feed snapshots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantfeed.functions.times import hour_key, parse_hour_key
from plantfeed.kinds import GRID_KIND, KIND_NAMES

# Top-level directories of the raw and curated zones.
RAW_FOLDER = "raw"
CURATED_FOLDER = "transform"

_SNAPSHOT_PATH_PATTERN = rf"\A{RAW_FOLDER}/(?:(?:{'|'.join(KIND_NAMES)})/[A-Za-z0-9]+|{GRID_KIND})/([^/]+)\.csv\z"


def snapshot_path(hour: Column | str = "snapshot_hour") -> Column:
    """Build the path ``raw/{kind}/{plant}/{hour}.csv``. The grid feed has no plant directory."""
    file_name = F.concat(hour_key(hour), F.lit(".csv"))
    return F.concat_ws("/", F.lit(RAW_FOLDER), "kind", "plant", file_name)


def curated_path(hour: Column | str = "snapshot_hour") -> Column:
    """Build the path ``transform/{kind}/{hour}/`` that identifies a snapshot's curated batch."""
    return F.concat_ws("/", F.lit(CURATED_FOLDER), "kind", hour_key(hour), F.lit(""))


def path_columns(path: Column) -> dict[str, Column]:
    """Extract ``kind``, ``plant`` and ``snapshot_hour``. All are null for a non-snapshot path."""
    hour = parse_hour_key(F.regexp_extract(path, _SNAPSHOT_PATH_PATTERN, 1))
    parts = F.when(hour.isNotNull(), F.split(path, "/"))
    return {
        "kind": F.get(parts, 1),
        "plant": F.when(
            ~path.startswith(f"{RAW_FOLDER}/{GRID_KIND}/"), F.get(parts, 2)
        ),
        "snapshot_hour": hour,
    }
