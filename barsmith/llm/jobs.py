"""Corpus jobs over a folder of ``<table>.parquet`` tables (``documents``,
``embeddings``, ``labels``, ``pages``), each ``job(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.bpe import round_trip
from barsmith.llm.mixing import mixing_schedule
from barsmith.llm.near_texts import near_duplicate_texts
from barsmith.llm.near_vectors import near_duplicate_vectors
from barsmith.llm.repeated_text import remove_repeats
from barsmith.llm.secrets import secret_report
from barsmith.llm.sharding import assign_shards
from barsmith.llm.token_alignment import align_tokens
from barsmith.llm.token_files import read_token_files, write_token_files
from barsmith.llm.toxicity import score_toxicity, train_toxicity
from barsmith.llm.vector_search import top_inner_products
from barsmith.llm.web_archive import find_captures, read_captures, write_archive
from barsmith.sources.tables import read_table, work_folder


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 40 shards by its id (law ``key``)."""
    out = assign_shards(read_table(spark, data_dir, "documents"), 40)
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    plan = mixing_schedule(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "source", "copies", "finish")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return round_trip(read_table(spark, data_dir, "documents"))


def write_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token files and read every document's
    place and checksum back from them."""
    folder = work_folder(spark, "document_tokens")
    write_token_files(read_table(spark, data_dir, "documents"), folder)
    return read_token_files(spark, folder)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of all ids whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out())
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return secret_report(read_table(spark, data_dir, "documents"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_texts(read_table(spark, data_dir, "documents"))


def trim_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document keeps once passages of earlier ones are gone."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept_text")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive, look every page up in its index and
    read the records back."""
    pages, folder = read_table(spark, data_dir, "pages"), work_folder(spark, "page_archive")
    write_archive(pages, folder)
    found = read_captures(find_captures(pages, folder), folder, with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document."""
    return align_tokens(read_table(spark, data_dir, "documents"))
