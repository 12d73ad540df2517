"""From raw documents to token ids of a deduplicated, weighted corpus.

Every stage takes (session, documents, folder of the tables) and returns a table;
all but the last return the columns of the documents and leave other columns out.
Each works on whatever the one before has kept, and is written before the next
reads it, since most stages read their input more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.config import fresh_path
from gridflow.llm import bpe, language, line_dedup, mixing, near_dedup
from gridflow.llm.folds import held_out
from gridflow.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language is ambiguous.
    A missing language is filled with the predicted one."""
    docs = docs.select(*COLUMNS)
    found = language.identify(docs, language.learn(docs.where(~held_out("doc_id"))))
    return found.where(~F.col("ambiguous") & (F.col("lang_pred") != language.UNKNOWN)).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has, and documents of which
    nothing but white space is left."""
    left = line_dedup.drop_repeated_passages(docs.select(*COLUMNS))
    untouched = F.size("removed_lines") == 0
    return (
        left.where(untouched | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.when(untouched, F.col("n_chars")).otherwise(F.length("text"))).select(*COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of equal rows.
    Documents without a key stay unless a near copy has one."""
    groups = near_dedup.near_duplicates(docs)
    kept = (
        groups.where("kept OR component_id IS NULL")
        .groupBy("doc_id", F.coalesce("component_id", "text_hash").alias("group")).agg(F.min("text_hash").alias("text_hash"))
        .select(F.xxhash64("doc_id", "text_hash").alias("of")).distinct()
    )
    row = F.xxhash64("doc_id", F.xxhash64("text"))
    return docs.select(*COLUMNS, row.alias("of")).join(kept, "of", "left_semi").dropDuplicates(["of"]).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    sized = docs.select(*COLUMNS, mixing.word_count("text").alias("size")).withColumn("place", mixing.shuffled_place("doc_id", "size"))
    mixed = mixing.take(sized, mixing.plan_mix(sized.select("source", "size", "place")))
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = bpe.encode(docs.select(*COLUMNS), bpe.read_ranks(), decoded=True)
    intact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", intact.alias("intact"))


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
