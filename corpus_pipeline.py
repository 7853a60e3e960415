"""Turn raw documents into packed training sequences, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.llm import common, line_dedup, ngram_join, packing, quality, toxicity


def keep_sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.rate(docs).where("kept").select(docs.columns)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not likelier toxic than not, learnt from the labels of the input folder."""
    model = toxicity.train(docs, common.table(spark, sf_dir, "labels").where(~toxicity.held_out()))
    return toxicity.score(docs, model).where("predicted = 0").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that ten or more of them share; ``n_chars`` follows the text."""
    kept = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; equal rows count as copies, and rows need no id."""
    row = F.xxhash64("doc_id", "text")
    kept = ngram_join.join(docs.select(row.alias("row"), "text"), "row").where("row = component_id").groupBy("row").agg(F.count(F.lit(1)).alias("times"))
    kept = common.stored(kept)
    once = docs.join(kept.where("times = 1"), row == F.col("row"), "left_semi")
    repeated = docs.join(kept.where("times > 1"), row == F.col("row"), "left_semi")
    return once.union(repeated.dropDuplicates(["doc_id", "text"])).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1,024."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_sound),
    ("toxicity", keep_civil),
    ("line deduplication", drop_common_lines),
    ("near duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on what the one before wrote."""
    folder = session.workspace(spark, "corpus")
    docs = common.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
