"""Entry points: one operator each over a folder of tables."""

from __future__ import annotations

import os
from hashlib import sha256
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.llm import (
    clustering, decontamination, exact_dedup, fill_in_middle, line_dedup, mixing, near_dedup, page_text, quality, sharding,
    token_counts, token_files,
)
from cinelens.llm import personal_data as pii
from cinelens.llm.storage import stored
from cinelens.session import run_folder

END_OF_TEXT = 2
KEEP_SCORE = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text, and the row of each that stays."""
    return exact_dedup.exact_groups(read(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    sizes = stored(mixing.with_sizes(docs).drop("text"), "mixing-sizes")
    return mixing.with_copies(sizes, mixing.mixing_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def checksums(ids: list[np.ndarray]) -> dict[str, list]:
    return {"ids_crc32": [crc32(x.astype("<u4").tobytes()) for x in ids]}


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and sum up each document's ids."""
    manifest = token_files.write_token_files(
        read(spark, folder, "documents"), run_folder(spark, "token-files"), tokenizer_path(), END_OF_TEXT
    )
    return token_files.map_documents(manifest, checksums, "ids_crc32 long")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in a ten-word passage of the benchmark."""
    found = decontamination.benchmark_overlap(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def held_out() -> Column:
    """One document in five, by its id, whose labels are never learned."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def train_on(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Learn from the labelled good documents and the unlabelled mass, outside the held-out fifth."""
    good = labels.where((F.col("quality") == 1) & ~held_out())
    return quality.train_quality(docs, good, docs.where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    docs = read(spark, folder, "documents")
    model = train_on(docs, read(spark, folder, "labels"))
    return (
        docs.select("doc_id", held_out().alias("held_out"), quality.quality_score("text", model).alias("score"))
        .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts of what fixed patterns find."""
    docs = read(spark, folder, "documents")
    found = docs.select("doc_id", pii.personal_data("text").alias("spans"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    by_pattern = "filter(spans, s -> s.by_pattern)"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.by_pattern and s.kind = '{kind}')) as long)").alias(f"n_{kind}")
          for kind in pii.KINDS],
        F.sha2(F.expr(joined.format(by_pattern)), 256).alias("base_sha256"), F.expr(joined.format("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_dedup.near_duplicates(read(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every stored web page."""
    return page_text.extract_text(read(spark, folder, "pages"))


def token_counts_after_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document before and after its personal data is masked."""
    path = tokenizer_path()
    masks = F.expr("transform(spans, s -> struct(s.start as start, s.end as end, concat('[', s.kind, ']') as replacement))")
    return (
        read(spark, folder, "documents")
        .select("doc_id", "text", token_counts.token_tree("text", path).alias("tree"), pii.personal_data("text").alias("spans"))
        .select("doc_id", "tree", masks.alias("edits"), F.when(F.size("spans") > 0, F.col("text")).alias("text"))
        .select("doc_id", "tree", "edits", token_counts.apply_edits("text", "tree", "edits", path).alias("edited"))
        .select(
            "doc_id", token_counts.total("tree").alias("n_tokens"), F.size("edits").cast("long").alias("n_edits"),
            F.coalesce(token_counts.total("edited.tree"), token_counts.total("tree")).alias("n_tokens_after"),
            F.coalesce("edited.n_encoded", F.lit(0)).cast("long").alias("n_chars_encoded"),
        )
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of fifty words and more that earlier ones hold."""
    return line_dedup.remove_repeated_runs(read(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with the inertia of its cluster and of all."""
    vectors = clustering.integer_vectors(read(spark, folder, "embeddings"))
    assigned, centroids = clustering.cluster_vectors(vectors)
    assigned = stored(assigned, "vector-clusters")
    sums = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = [
        (i, sums.get(i, 0), sum(sums.values()), sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for i, centroid in enumerate(centroids.tolist())
    ]
    found = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(found), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into eight shards whose sizes differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffled_shards(read(spark, folder, "documents"), 8).select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def fill_in_middle_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Turn every document into a fill-in-middle sample, and back."""
    samples = fill_in_middle.fill_in_middle(read(spark, folder, "documents"))
    return samples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"),
    )
