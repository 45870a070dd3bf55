"""Turn a folder of raw documents into token ids for model training.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "/data/corpus")

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars)
and ``labels.parquet`` (doc_id, toxic). Each stage takes (spark, docs,
data_dir) and works on all documents that the stage before it kept; its result
is written as Parquet to the shared folder and read again."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.bpe import round_trip
from barsmith.llm.jobs import held_out
from barsmith.llm.mixing import mix_sources
from barsmith.llm.near_texts import near_duplicate_texts
from barsmith.llm.secrets import redact_secrets
from barsmith.llm.toxicity import score_toxicity, train_toxicity
from barsmith.sources.tables import read_table, work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below a half. Null and empty texts
    stay. Labels that do not tell texts apart, such as none at all or toxic
    ones only, drop nothing."""
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out())
    if not len(model.features):
        return docs
    return score_toxicity(docs, model).where("toxicity < 0.5 OR coalesce(text, '') = ''").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group. Rows
    with a null id or without words stay."""
    gone = near_duplicate_texts(docs).where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that each source reaches its target share of words;
    a document of a small source comes up to three times."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return round_trip(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), work_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
