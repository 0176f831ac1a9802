"""The corpus operators applied to the tables of one folder.

Every job takes ``(spark, root)`` and returns one row per document or page, or
the pairs it found.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import (clustering, decontamination, language_id, mixing, multi_index, quality, secrets,
                          sharding, simhash, token_files, toxicity, warc)
from rollbook.llm.common import held_out, read, stored, word_count
from rollbook.session import new_run_dir


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents with their SimHash and the group of near copies they belong to."""
    groups = simhash.near_duplicates(read(spark, root, "documents"), shingle_words=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; one fifth is held out of training."""
    docs = read(spark, root, "documents")
    profiles = language_id.fit_profiles(docs.where(~held_out(F.col("doc_id"))))
    return language_id.predict_language(
        docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"),
        profiles).drop("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it they hold."""
    return decontamination.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def source_weights() -> F.Column:
    """Sources in code point order weigh 5, 2 and 1, repeating."""
    return F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("source_rank") % 3 + 1).cast("int"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 150 % of all words takes."""
    sizes = stored(read(spark, root, "documents")
                   .select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    plan = mixing.mixing_plan(sizes, source_weights(), share=1.5, max_repeats=2.0)
    times = mixing.copies(F.col("doc_id"), F.col("rate"), F.col("seed"))
    return mixing.joined(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to WARC archives and read back, with repeats as revisits."""
    path = new_run_dir(spark, "warc") + "/archives"
    warc.write_archives(warc.resolve_revisits(read(spark, root, "pages")), path)
    records = warc.read_archives(spark, path)
    found = stored(records.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest(F.col("payload")).alias("payload_digest"), "record_type", "refers_to"),
        "warc-records")
    kept = found.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("b"),
        F.col("payload_digest").alias("d"))
    return found.join(kept, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "b").alias("payload_bytes"),
        F.coalesce("payload_digest", "d").alias("payload_digest"), "record_type", "refers_to")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Documents encoded to ORC token files; where each lies, read from the files."""
    path = new_run_dir(spark, "tokens") + "/ids"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(read(spark, root, "documents"), path, tokenizer)
    return token_files.token_index(spark, path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 40 shards of near-equal bytes, with their slot in the shard."""
    packed = sharding.with_shards(read(spark, root, "documents").select("doc_id", "text"), 40)
    rows = packed.select(
        "doc_id", sharding.document_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "__unit", "__unit_start")
    return sharding.with_slots(rows).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; one fifth is held out of training."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    training = docs.where(~held_out(F.col("doc_id")))
    model = toxicity.fit_characters(training)
    labels = read(spark, root, "labels").select("doc_id", "toxic")
    telling = toxicity.fit_signs(training.join(labels, "doc_id"), model)
    return toxicity.score_toxicity(docs, model, telling).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Likely secrets in documents, after the forest has dropped false positives.
    It learns from four fifths of the documents, from findings whose format leaves no
    doubt, and judges all findings."""
    docs = read(spark, root, "documents")
    findings = stored(secrets.find_candidates(docs, secrets.dictionary(docs)), "secret-candidates")
    labelled = findings.where(~held_out(F.col("doc_id"))).withColumn("label", secrets.label_by_format())
    return secrets.score_findings(findings, labelled).where("score >= 0.5").select(
        "doc_id", "start", F.length("finding").alias("length"), "score")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the embedding vectors after five rounds from 40 hashed starts."""
    points = stored(read(spark, root, "embeddings").select(
        "vec_id", clustering.integer_vector(F.col("embedding"), dims=64).alias("point"))
        .where("point is not null"), "cluster-points")
    start = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    centroids = clustering.fit_centroids(points, clustering.first_centroids(points, 40, start), rounds=5)
    found = stored(clustering.assign_clusters(points, centroids), "clusters")
    spread = {r["cluster"]: r["d"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    if not spread:
        spread, centroids = {0: 0}, [[]]

    def per_cluster(values: list, kind: str) -> F.Column:
        return F.element_at(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("cluster") + 1)

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return found.select(
        "vec_id", "cluster", "distance",
        per_cluster([spread.get(i, 0) for i in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        per_cluster(digests, "string").alias("centroid_sha256"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return multi_index.nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
