"""Named jobs over the corpus tables, each ``(spark, data_dir) -> DataFrame``.

Each applies one operator with production settings to its whole table and
returns one row per input row or key, with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from seekframe.llm import bpe, decontaminate, html, jaccard, quality, suffixes, tokenfile, topk, warc, whitening
from seekframe.llm.tables import read_table, saved
from seekframe.sources import storage

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; token count and digests of the ids
    (little-endian unsigned 32-bit integers) and of the decoded text."""
    return bpe.token_digests(read_table(spark, data_dir, "documents"), tokenizer_path())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, from which items, and
    whether that is 5 % of its words or more."""
    found = decontaminate.find_benchmark_text(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token files, each ended by id 1, and
    read back every document's place, length and checksum."""
    return tokenfile.packed_documents(spark, read_table(spark, data_dir, "documents"), tokenizer_path(), end_id=1)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of 0.9 or more over three-word shingles."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"), width=3, percent=90)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once every byte inside a 100-byte string
    that also starts earlier is removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return suffixes.without_repeats(docs).select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.bytes", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and whether it is worth keeping: well-formed and not abusive."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.judge(docs, read_table(spark, data_dir, "labels")).select("doc_id", "judged.score", "judged.keep")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_text(read_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth id, among all others."""
    return topk.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first eight whitened components, with the
    components' shares of variance and how far the result is from white."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    white = saved(whitening.whiten(vectors, offset=100_000, components=8).select("vec_id", "white"), "white_vectors")
    one_by_one = white.select("vec_id", "white.n", "white.deviation", F.posexplode(F.arrays_zip("white.whitened", "white.explained")).alias("at", "on"))
    return one_by_one.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "on.whitened", "on.explained",
        F.lit(whitening.identity_error(white)).cast("double").alias("identity_error"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, repeated payloads once, and read the
    records back: size and digest of each payload, and what a record refers to."""
    folder = storage.new_run_dir(spark, "web_archive")
    warc.write_pages(read_table(spark, data_dir, "pages"), folder)
    return warc.archived_payloads(spark, folder)
