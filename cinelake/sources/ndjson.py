"""Reading NDJSON snapshot folders back with a declared schema.

Values that a JSON reader would turn into binary floats or local times are
stored as text (see :mod:`cinelake.functions.serialize`) and cast back here,
so a bronze round trip is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinelake.functions import serialize
from cinelake.sinks import files
from cinelake.sinks.lake import JSON_SUFFIX


def _keep(schema: T.StructType, columns: list[str] | None) -> T.StructType:
    if columns is None:
        return schema
    wanted = set(columns)
    return T.StructType([f for f in schema.fields if f.name in wanted])


def read_ndjson(spark: SparkSession, folder: str, schema: T.StructType, columns: list[str] | None = None,
                suffix: str = JSON_SUFFIX) -> DataFrame:
    """Read the files directly in ``folder`` whose names end in ``suffix``, compared case-insensitively.

    The default suffix ``json.gz`` takes both ``.json.gz`` and ``.ndjson.gz`` parts.

    Types come from ``schema``, never from inference; a malformed line or
    an unreadable file fails the scan.  With ``columns``, only listed
    columns that exist in the schema are kept.  A folder with no matching
    file gives an empty frame with the schema.
    """
    target = _keep(schema, columns)
    paths = matching_files(spark, folder, suffix)
    if not paths:
        return spark.createDataFrame([], target)
    df = spark.read.schema(serialize.wire_schema(schema)).option("mode", "FAILFAST").json(paths)
    return serialize.from_wire(df, target)


def matching_files(spark: SparkSession, folder: str, suffix: str = JSON_SUFFIX) -> list[str]:
    """Files directly in ``folder`` whose names end in ``suffix`` (any case), in name order.

    This is a metadata listing on the driver; a snapshot folder holds a
    bounded number of parts.
    """
    wanted = suffix.lower()
    return [p for p, _ in files.list_files(spark, folder) if p.rsplit("/", 1)[1].lower().endswith(wanted)]


def read_ndjson_tolerant(spark: SparkSession, folder: str, schema: T.StructType,
                         suffix: str = JSON_SUFFIX) -> tuple[DataFrame, DataFrame]:
    """Read a folder while skipping whole files that cannot be read; also return the skipped files.

    A distributed ``binaryFile`` pass first decompresses and parses every
    matching file on the executors (one task per file); files that fail are
    reported with their error and left out of the scan, so a damaged file
    never contributes part of its rows.
    """
    import gzip
    import io
    import json as _json

    import pandas as pd

    from cinelake import session

    session.ship_package(spark)

    paths = matching_files(spark, folder, suffix)
    if not paths:
        return spark.createDataFrame([], schema), spark.createDataFrame([], "path string, error string")
    listing = spark.read.format("binaryFile").load(paths).select("path", "content")

    def check(batches):
        for pdf in batches:
            errors = []
            for content in pdf["content"]:
                try:
                    packed = io.BytesIO(content)
                    for line in gzip.open(packed) if bytes(content[:2]) == b"\x1f\x8b" else packed:  # never unpacked as a whole
                        if line.strip():
                            _json.loads(line.decode("utf-8"))
                    errors.append(None)
                except Exception as exc:  # any failure means the whole file is skipped
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"path": pdf["path"], "error": errors})

    # One small row per file comes back: the list of files, not their data.
    rows = listing.mapInPandas(check, "path string, error string").collect()
    bad = [(r["path"], r["error"]) for r in rows if r["error"] is not None]
    good = [r["path"] for r in rows if r["error"] is None]
    skipped = spark.createDataFrame(bad, "path string, error string")
    if not good:
        return spark.createDataFrame([], schema), skipped
    df = spark.read.schema(serialize.wire_schema(schema)).option("mode", "FAILFAST").json(good)
    return serialize.from_wire(df, schema), skipped
