"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before kept and returns those it
keeps; the last returns where each document's token ids lie. Ids may repeat or
be missing, so the first stage numbers its rows: deduplication and
decontamination drop documents by that number, ``row_key``, and mixing draws by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.llm import decontamination, mixing, near_dedup, quality, queries, token_files
from cinelens.llm.storage import stored
from cinelens.session import run_folder


def _by_key(docs: DataFrame) -> DataFrame:
    """The texts, with their row's key as the id."""
    return docs.select(F.col("row_key").alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose key is not among ``dropped``."""
    return docs.join(stored(dropped.select("row_key"), "dropped-documents"), "row_key", "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; an empty text is scored like any other."""
    model = queries.train_on(docs, queries.read(spark, folder, "labels"))
    return docs.where(quality.quality_score("text", model) >= queries.KEEP_SCORE).withColumn("row_key", F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: one with the smallest id, if any has an id."""
    others = near_dedup.near_duplicates(_by_key(docs)).where("not kept").select(F.col("doc_id").alias("row_key"), "component_id")
    others = stored(others, "near-copies")
    members = others.union(others.select("component_id", "component_id").distinct())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = members.join(docs.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(first.alias("first"))
    return _without(docs, members.join(kept.select("first.row_key"), "row_key", "left_anti"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of the benchmark."""
    found = decontamination.benchmark_overlap(_by_key(docs), queries.read(spark, folder, "benchmark"))
    return _without(docs, found.where("n_hit > 0").withColumnRenamed("doc_id", "row_key"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every source near its target, leaving out or repeating documents."""
    # The document travels as one column, so that none of its own can clash with the mix's.
    document = F.struct(*[c for c in docs.columns if c != "row_key"]).alias("document")
    rows = docs.select(document, F.col("row_key").alias("doc_id"), "source", "text")
    sizes = stored(mixing.with_sizes(rows.drop("document")).drop("text"), "mixing-sizes")
    mixed = mixing.with_copies(mixing.with_sizes(rows), mixing.mixing_plan(sizes))
    return mixed.where("copies > 0").select("document", F.explode(F.expr("sequence(1, copies)"))).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return each document's place in them, read back."""
    manifest = token_files.write_token_files(docs, run_folder(spark, "corpus-tokens"), queries.tokenizer_path(), queries.END_OF_TEXT)
    return token_files.map_documents(manifest, queries.checksums, "ids_crc32 long")


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_copies),
    ("mixing", mix_by_weight),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it."""
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
