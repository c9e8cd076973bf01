"""Turn raw documents into training tokens: filter by quality, deduplicate, mix the sources, and tokenize.

Each stage consumes the full output of the previous one, and all but the last preserve the input schema. The first
stage drops null texts and texts without words, and the second drops duplicate rows; each stage also handles such
rows, and an empty table, when run on its own. Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterdock.llm.bpe import encode_texts
from rosterdock.llm.exact_dedup import drop_exact_duplicates
from rosterdock.llm.minhash import drop_near_duplicates
from rosterdock.llm.quality import QualityClassifier
from rosterdock.llm.queries import (
    read_table,
    build_default_mix,
    load_default_vocabulary,
)
from rosterdock.session import build_session, new_scratch_path
from rosterdock.sources.files import resolve_hadoop_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by a classifier trained on their weak labels. Texts without words are dropped."""
    return QualityClassifier(docs).drop_junk(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the smallest id. A null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the default mix in order, with one row each time a document is sampled and no texts without words."""
    return build_default_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``. A null text has no tokens."""
    encoded_df = encode_texts(docs, load_default_vocabulary()).drop("text")
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix_sources),
    ("encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in a data directory.

    Each stage's output is checkpointed as Parquet to a new path in the shared scratch directory, so losing an executor
    does not recompute completed stages. Once a checkpoint is written, this run's previous one is deleted.
    """
    docs = read_table(spark, sf_dir)
    previous_path = None
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        stage_path = new_scratch_path(spark, name)
        result_df.write.parquet(stage_path, mode="errorifexists")
        if previous_path:
            file_system, hadoop_path = resolve_hadoop_path(spark, previous_path)
            file_system.delete(hadoop_path, True)
        docs = spark.read.schema(result_df.schema).parquet(stage_path)
        previous_path = stage_path
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(
        arguments.output, mode="errorifexists"
    )
