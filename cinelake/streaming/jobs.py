"""Streaming versions of the ingest and the star: rating ingest, the movie dimension and the rating fact.

Every micro-batch is validated with the same contracts as the batch jobs.
Invalid records go to a quarantine folder of the stream; valid ones are
merged so that the final tables equal the batch results whatever the
batch split:

* ingest: valid records land as bronze NDJSON parts, and each batch's
  counts and undeclared fields are kept so the manifest covers the whole stream;
* movie dimension: the valid record with the smallest ``seq`` per id wins;
* rating fact: per (user, movie), the latest time, then the highest rating.

The dimension is a streaming aggregation whose state store holds the winning
row per key; each micro-batch appends only the keys it changed to a change
log, which readers resolve by newest batch. The fact needs no state: each
micro-batch appends its own best row per key, and readers take the best of them.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import session
from cinelake.functions import serialize
from cinelake.operators import refine
from cinelake.operators.contracts import Contract
from cinelake.plans import ingest, star
from cinelake.plans.records import CONTRACTS, MOVIE, RATING
from cinelake.sinks import files
from cinelake.sinks import lake as L
from cinelake.sources.tables import spread
from cinelake.streaming.feeds import FILES_PER_BATCH, ChangeLog, read_feed_stream, run_to_end

STATS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("records_valid", T.LongType()),
        T.StructField("records_invalid", T.LongType()),
        T.StructField("unexpected_fields", T.ArrayType(T.StringType())),
    ]
)


def _write_lines(lines: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's lines once: the batch's folder is replaced on a replay."""
    lines.select("line").write.mode("overwrite").option("compression", "gzip").text(f"{folder}/batch={batch_id:012d}")


def land_stream(spark: SparkSession, feed_path: str, contract: Contract, bronze: str, quarantine: str, state: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Read a feed as a stream to its present end: valid records to ``bronze``, others to ``quarantine``.

    Each batch has its own folder, which a replayed batch rewrites, so every record lands once.
    ``state`` holds the progress and each batch's counts and undeclared fields for the manifest.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Only the finished lines are kept between the writes, in parts that do not grow with the batch.
        lines = ingest.layer_lines(star.validated(spread(batch), contract), contract).persist()
        try:
            _write_lines(lines.filter("valid"), bronze, batch_id)
            _write_lines(lines.filter("not valid"), quarantine, batch_id)
            agg = lines.agg(
                F.count_if("valid").alias("records_valid"),
                F.count_if(~F.col("valid")).alias("records_invalid"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("unexpected")))).alias("unexpected_fields"),
            )
            agg.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*").write.mode("overwrite").json(f"{state}/_stats/batch={batch_id:012d}")
        finally:
            lines.unpersist()

    run_to_end(read_feed_stream(spark, feed_path, files_per_batch), handle, f"{state}/_checkpoint")


def ingest_ratings_stream(spark: SparkSession, feed_path: str, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest the rating feed as a stream into bronze and quarantine under ``root``; returns bronze read back.

    The manifest of the whole stream so far is written to ``_manifest`` when all available files are read.
    """
    run = L.Run(*session.new_run_id())
    land_stream(spark, feed_path, RATING, f"{root}/bronze", f"{root}/quarantine", root, files_per_batch)
    if files.list_dirs(spark, f"{root}/_stats"):
        stream_manifest(spark, root, run).coalesce(1).write.mode("overwrite").json(f"{root}/_manifest")
    return read_bronze_batches(spark, f"{root}/bronze")


def _stream_totals(spark: SparkSession, state: str) -> tuple[int, int, list[str]]:
    """Valid records, invalid records and undeclared fields over all batches of a stream."""
    if not files.list_dirs(spark, f"{state}/_stats"):
        return 0, 0, []
    row = _stats_total(spark, state).first()
    return row["records_valid"], row["records_invalid"], row["unexpected_fields"]


def _lasting_run(spark: SparkSession, root: str) -> L.Run:
    """The run that ``root`` belongs to: a new one at first, the same one after a restart."""
    path = f"{root}/_run.json"
    if not files.exists(spark, path):
        run_id, started = session.new_run_id()
        files.mkdirs(spark, root)
        files.write_text(spark, path, json.dumps({"run_id": run_id, "started_at": started.isoformat()}))
    kept = json.loads(files.read_text(spark, path))
    return L.Run(kept["run_id"], _dt.datetime.fromisoformat(kept["started_at"]))


def ingest_run_stream(spark: SparkSession, feed_paths: dict[str, str], root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest several collections as streams under one run; returns the run's manifests.

    ``feed_paths`` maps ``genres``, ``movies`` and ``ratings`` to their feeds. Manifests are
    written when every stream has been read to its end. A stream that aborts leaves a ``failed``
    manifest and stops the run; calling again with the same ``root`` goes on where it stopped,
    under the same run, and replaces that manifest.
    """
    lake, run = L.Lake(root), _lasting_run(spark, root)

    def manifest(name: str, status: str | None = None) -> None:
        valid, invalid, unexpected = _stream_totals(spark, f"{root}/_streams/{name}")
        status = status or ("partial" if invalid else "success")
        L.write_manifest(spark, lake, run, name, CONTRACTS[name].endpoint, status, valid, invalid, unexpected, _dt.datetime.now(_dt.timezone.utc))

    for name, path in feed_paths.items():
        try:
            land_stream(spark, path, CONTRACTS[name], lake.snapshot("bronze", name, run), lake.snapshot("quarantine", name, run), f"{root}/_streams/{name}", files_per_batch)
        except Exception:
            manifest(name, "failed")
            raise
    for name in feed_paths:
        manifest(name)
    return L.read_manifests(spark, lake).filter(F.col("run_id") == run.run_id)


def read_bronze_batches(spark: SparkSession, bronze: str, contract: Contract = RATING) -> DataFrame:
    """The records of all batches, in one scan."""
    schema = star.valid_schema(contract)
    if not files.list_dirs(spark, bronze):
        return spark.createDataFrame([], schema)
    return serialize.from_wire(spark.read.schema(serialize.wire_schema(schema)).option("mode", "FAILFAST").json(bronze), schema)


def _stats_total(spark: SparkSession, state: str) -> DataFrame:
    """One row with the counts and undeclared fields of all batches."""
    return spark.read.schema(STATS_SCHEMA).json(f"{state}/_stats").agg(
        F.sum("records_valid").cast("bigint").alias("records_valid"),
        F.sum("records_invalid").cast("bigint").alias("records_invalid"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("unexpected_fields")))).alias("unexpected_fields"),
    )


def stream_manifest(spark: SparkSession, root: str, run: L.Run) -> DataFrame:
    """The manifest of the whole stream: counts and undeclared fields over all batches."""
    total = _stats_total(spark, root)
    now = _dt.datetime.now(_dt.timezone.utc)
    return total.select(
        F.lit(run.run_id).alias("run_id"),
        F.lit("ratings").alias("dataset"),
        F.lit("bronze").alias("layer"),
        F.lit(RATING.endpoint).alias("endpoint"),
        F.lit(run.date).alias("snapshot_date"),
        F.lit(run.started_at).alias("started_at"),
        F.lit(now).alias("finished_at"),
        F.when(F.col("records_invalid") > 0, "partial").otherwise("success").alias("status"),
        "records_valid",
        "records_invalid",
        "unexpected_fields",
        F.lit(L.SCHEMA_VERSION).alias("schema_version"),
    )


KEPT_MOVIE = star.valid_schema(MOVIE)


def _quarantine_stream(spark: SparkSession, feed_path: str, contract, root: str, files_per_batch: int) -> None:
    """Quarantine the invalid records of a feed stream, one folder per micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        bad = star.validated(spread(batch), contract).filter(~F.col("valid"))
        _write_lines(ingest.quarantine_lines(bad), f"{root}/quarantine", batch_id)

    run_to_end(read_feed_stream(spark, feed_path, files_per_batch), handle, f"{root}/_checkpoint_quarantine")


def dim_movie_stream(spark: SparkSession, feed_path: str, root: str, files_per_batch: int = FILES_PER_BATCH) -> ChangeLog:
    """Keep the movie dimension current from the movie feed read as a stream.

    A streaming aggregation keeps, per id, the minimum of (seq, record) in
    the state store: the valid record with the smallest ``seq`` wins
    whatever the batch split, and a later record never changes a kept row.
    Each micro-batch appends the ids it touched to a change log, and their
    genres to that of the bridge (see :func:`streamed_bridge`).
    """
    _quarantine_stream(spark, feed_path, MOVIE, root, files_per_batch)
    valid = star.valid_rows(star.validated(read_feed_stream(spark, feed_path, files_per_batch), MOVIE))
    fields = [f.name for f in KEPT_MOVIE.fields]
    best = valid.groupBy("id").agg(F.min(F.struct(*fields)).alias("_kept")).select("_kept.*")
    log, links = ChangeLog(spark, f"{root}/kept_movies", KEPT_MOVIE, ["id"]), _bridge_log(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("batch", F.lit(batch_id).cast("bigint")).persist()
        try:
            log.append(changed, batch_id)
            links.append(changed.select(F.col("id").alias("movie_id"), F.transform("genres", lambda g: g["id"]).alias("genre_ids"), "batch"), batch_id)
        finally:
            changed.unpersist()

    run_to_end(best, handle, f"{root}/_checkpoint", output_mode="update")
    return log


def _bridge_log(spark: SparkSession, root: str) -> ChangeLog:
    schema = T.StructType([T.StructField("movie_id", T.IntegerType()), T.StructField("genre_ids", T.ArrayType(T.IntegerType()))])
    return ChangeLog(spark, f"{root}/bridge_movie_genre", schema, ["movie_id"])


def streamed_bridge(spark: SparkSession, root: str) -> DataFrame:
    """The (movie, genre) pairs that :func:`dim_movie_stream` maintains under ``root``."""
    pairs = _bridge_log(spark, root).current().select("movie_id", F.explode("genre_ids").alias("genre_id"))
    return pairs.where("genre_id is not null").distinct()


def fact_rating_stream(spark: SparkSession, feed_path: str, movies: DataFrame, root: str, files_per_batch: int = FILES_PER_BATCH) -> ChangeLog:
    """Keep the rating fact current from the rating feed read as a stream, against ``movies`` (this run's dimension).

    Each record is judged once. Invalid ones go to quarantine; of the valid ratings of known
    movies, each micro-batch appends the best one per (user, movie) to a change log. Readers take
    the best of all batches: the latest time, then the highest rating, whatever the arrival
    order or batch split. So no rating is held in memory between batches.
    """
    newest_first = [F.col("timestamp").desc(), F.col("rating").desc()]
    log = ChangeLog(spark, f"{root}/fact_rating", star.FACT_RATING, ["user_id", "movie_id"], newest_first)
    known_ids = movies.select("id").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = star.validated(spread(batch), RATING)
        # Valid records need only their fields from here on, invalid ones only their line.
        judged = checked.select("valid", "record.*", F.when(~F.col("valid"), ingest.quarantine_line()).alias("line")).persist()
        try:
            _write_lines(judged.filter("not valid"), f"{root}/quarantine", batch_id)
            known = refine.keep_known(judged.filter("valid"), known_ids, "movie_id", "id")
            best = known.groupBy("user_id", "movie_id").agg(F.max(F.struct("timestamp", "rating")).alias("_kept"))
            log.append(best.select("user_id", "movie_id", "_kept.rating", "_kept.timestamp", F.lit(batch_id).cast("bigint").alias("batch")), batch_id)
        finally:
            judged.unpersist()

    run_to_end(read_feed_stream(spark, feed_path, files_per_batch), handle, f"{root}/_checkpoint")
    return log


LATE_FIGURES = "month date, on_time bigint, late bigint, on_time_sum decimal(38,1), late_sum decimal(38,1)"
CLOSINGS = "month date, seq bigint"
GRACE_DAYS = 7


def late_ratings_stream(spark: SparkSession, feed_path: str, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Monthly rating figures from the rating feed read as a stream in ``seq`` order, and what late ratings change.

    A month closes with the first valid rating given ``GRACE_DAYS`` days after its end or later.
    Ratings of the month fetched before that one are on time, later ones are late. When a month
    closes, its figures are added to ``published`` under ``root``. Returns, per month, whether it
    has closed, the ratings on time and late, the mean published and the mean of all.

    Every batch writes its own small folders of sums and closings, at most a row per month,
    and rewrites them if it is replayed. So the result depends neither on the batches nor on restarts.
    """
    closings, figures, published = (f"{root}/{k}" for k in ("closings", "figures", "published"))

    def until(folder: str, schema: str, batch_id: int) -> DataFrame:
        """What the batches up to this one wrote."""
        if not files.list_dirs(spark, folder):
            return spark.createDataFrame([], schema)
        return spark.read.schema(f"{schema}, batch bigint").parquet(folder).filter(F.col("batch") <= batch_id).drop("batch")

    def first_closing(batch_id: int) -> DataFrame:
        """Per month that a rating closed, with all months before it, the first such rating."""
        return until(closings, CLOSINGS, batch_id).groupBy("month").agg(F.min("seq").alias("seq"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = F.col("timestamp").cast("date")
        valid = star.valid_rows(star.validated(batch, RATING)).select("seq", "rating", F.trunc(day, "month").alias("month"), F.add_months(F.trunc(F.date_sub(day, GRACE_DAYS), "month"), -1).alias("closes")).persist()
        try:
            folder = f"batch={batch_id:012d}"
            valid.groupBy(F.col("closes").alias("month")).agg(F.min("seq").alias("seq")).coalesce(1).write.mode("overwrite").parquet(f"{closings}/{folder}")
            known = first_closing(batch_id)
            months = valid.select("month").distinct()
            closed = months.join(known.withColumnRenamed("month", "by"), F.col("by") >= F.col("month")).groupBy("month").agg(F.min("seq").alias("closed_at"))
            late = F.coalesce(F.col("seq") > F.col("closed_at"), F.lit(False))
            sums = valid.join(F.broadcast(closed), "month", "left").groupBy("month").agg(
                F.count_if(~late).alias("on_time"),
                F.count_if(late).alias("late"),
                F.sum(F.when(~late, F.col("rating"))).cast("decimal(38,1)").alias("on_time_sum"),
                F.sum(F.when(late, F.col("rating"))).cast("decimal(38,1)").alias("late_sum"),
            )
            sums.coalesce(1).write.mode("overwrite").parquet(f"{figures}/{folder}")
            _monthly(until(figures, LATE_FIGURES, batch_id), known).filter("closed").join(
                _monthly(until(figures, LATE_FIGURES, batch_id - 1), first_closing(batch_id - 1)).filter("closed"), "month", "left_anti"
            ).select("month", "on_time", "published_avg").coalesce(1).write.mode("overwrite").parquet(f"{published}/{folder}")
        finally:
            valid.unpersist()

    run_to_end(read_feed_stream(spark, feed_path, files_per_batch), handle, f"{root}/_checkpoint")
    end = (1 << 62) - 1
    return _monthly(until(figures, LATE_FIGURES, end), first_closing(end))


def _monthly(figures: DataFrame, closings: DataFrame) -> DataFrame:
    """Batch sums added up per month, with the means; a month is closed if any closing names it or a later one."""
    last = closings.agg(F.max("month")).first()[0]
    on_time, late = F.sum("on_time"), F.sum("late")
    return figures.groupBy("month").agg(
        F.coalesce(F.col("month") <= F.lit(last).cast("date"), F.lit(False)).alias("closed"),
        on_time.alias("on_time"),
        late.alias("late"),
        (F.sum("on_time_sum").cast("double") / F.nullif(on_time, F.lit(0))).alias("published_avg"),
        ((F.coalesce(F.sum("on_time_sum"), F.lit(0)) + F.coalesce(F.sum("late_sum"), F.lit(0))).cast("double") / (on_time + late)).alias("final_avg"),
    )
