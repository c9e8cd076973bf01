"""Corpus operators exposed as ``(spark, data_dir)`` functions, each running on a full table in the data directory.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the function holds the equivalent
DuckDB query, and the tests compare the two.
"""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterdock.llm.bpe import Vocabulary, decode_ids, encode_texts
from rosterdock.llm.embedding_dedup import find_near_duplicate_vectors
from rosterdock.llm.exact_dedup import find_exact_duplicates
from rosterdock.llm.frames import text_or_empty
from rosterdock.llm.language_model import LanguageModel
from rosterdock.llm.minhash import find_near_duplicates
from rosterdock.llm.mixing import CorpusMix
from rosterdock.llm.pseudonyms import pseudonymize
from rosterdock.llm.quality import QualityClassifier
from rosterdock.llm.sharding import assign_shards, shard_for_key
from rosterdock.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from rosterdock.operators.ordering import with_row_numbers
from rosterdock.session import ensure_min_parallelism
from rosterdock.sources.datasets import get_table_path

NUM_SHARDS = 16
RANK_FILE = "byte_bpe_50k.tiktoken"
SECRET_CONF = "spark.rosterdock.pseudonyms.secret"
EXAMPLE_SECRET = "an example that protects nothing"
URL_RULES = (
    UrlRule(ALLOW, "org/"),
    UrlRule(BLOCK, "example.org/es/"),
    UrlRule(BLOCK, "example.org/en/1"),
    UrlRule(ALLOW, "com/fr/"),
    UrlRule(BLOCK, "com/de/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def build_default_mix(documents: DataFrame) -> CorpusMix:
    """Build a mix whose word budget equals the total word count of ``documents``.

    Sources are sorted by code point, nulls last, and assigned the repeating weights 1, 2, 3, 1, ...
    """
    sources = documents.select(F.col("source").cast("string")).distinct()
    ranked_sources = with_row_numbers(
        sources, [F.asc_nulls_last("source")], "place", first=0
    )
    return CorpusMix(
        documents,
        ranked_sources.withColumn("weight", F.col("place") % 3 + 1),
        max_epochs=3,
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, after whitespace normalization, and whether it is kept."""
    return find_exact_duplicates(read_table(spark, data_dir))


EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, text_sha256
FROM (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW equal AS (PARTITION BY text_sha256)
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking documents that share 75% of their five-word shingles."""
    return find_near_duplicates(
        ensure_min_parallelism(read_table(spark, data_dir).select("doc_id", "text"))
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster, linking vectors with the same label and cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus, and a unigram baseline."""
    documents = ensure_min_parallelism(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = LanguageModel(documents.filter(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and keep flag, from a classifier trained only on heuristics."""
    documents = ensure_min_parallelism(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return QualityClassifier(documents).score(documents).drop("text")


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, along with their positions.

    The secret is read from the ``SECRET_CONF`` session config. If it is unset, a public example secret is used
    and a warning is issued.
    """
    secret = spark.conf.get(SECRET_CONF, EXAMPLE_SECRET)
    if secret == EXAMPLE_SECRET:
        warnings.warn(
            f"anyone can undo these pseudonyms until {SECRET_CONF} is set", stacklevel=2
        )
    return pseudonymize(
        ensure_min_parallelism(read_table(spark, data_dir).select("doc_id", "text")),
        secret.encode(),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard with 17, based only on its ID."""
    content = text_or_empty("text").cast("binary")
    doc_stats = read_table(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return assign_shards(doc_stats, NUM_SHARDS).select(
        *doc_stats.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(F.col("doc_id"), NUM_SHARDS + 1).alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's target and the number of words the default mix samples from it."""
    return build_default_mix(read_table(spark, data_dir)).report()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the longest matching rule in ``URL_RULES``, and the verdict."""
    classified_pages = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_pages.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules AS (
    SELECT *, split_part(rule, '/', 1) AS rule_host, substr(rule, strpos(rule, '/')) AS rule_path
    FROM (VALUES {", ".join(f"('{rule.pattern}', '{rule.verdict}')" for rule in URL_RULES)}) AS listed(rule, verdict)
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    vocabulary = load_default_vocabulary()
    documents = ensure_min_parallelism(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return decode_ids(
        encode_texts(documents, vocabulary).drop("text"), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
