"""Queries that run the text operators with production settings, given ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, regexp_extract, sha2, size

from riskgrove.llm import packing, secret_scan
from riskgrove.llm.decontamination import with_contamination
from riskgrove.llm.kernels.windows import PLACEMENT_COLUMNS
from riskgrove.llm.language_id import train_dictionaries, with_language
from riskgrove.llm.near_duplicates import find_near_duplicate_groups
from riskgrove.llm.pseudonyms import pseudonymize
from riskgrove.llm.token_counts import with_token_counts
from riskgrove.llm.toxicity import ToxicityModel, train_toxicity, with_toxicity
from riskgrove.llm.url_filter import ALLOW, BLOCK, Rule, host_and_path, classify_urls
from riskgrove.llm.vocabularies import vocabulary_path
from riskgrove.llm.workers import limit_worker_memory
from riskgrove.operators.joins import join_skewed
from riskgrove.sources.tables import table_path, ensure_parallelism

COUNTING_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_ID = 2

PSEUDONYM_KEY_SETTING = "spark.riskgrove.pseudonyms.secret"
# For demo runs only: this key is public, so anyone can reverse pseudonyms created with it.
DEMO_KEY = "public trial key"

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def get_pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)


def get_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding a 20% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_in_fold(0, of=5))
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with PII replaced by pseudonyms."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicate_groups(_load_documents(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    with_counts = with_token_counts(
        _load_documents(spark, data_dir), vocabulary_path(COUNTING_VOCABULARY)
    )
    return with_counts.drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document chunk, with a checksum instead of its token ids."""
    docs = _load_documents(spark, data_dir)
    chunks = packing.pack_documents(docs, vocabulary_path(PACKING_VOCABULARY), END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *PLACEMENT_COLUMNS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the locations of matching benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    with_matches = with_contamination(_load_documents(spark, data_dir), benchmark)
    return with_matches.select(
        "doc_id", "contaminated", size("matches").alias("n_items"), "matches"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its path template.

    Pages are not labelled directly. A page is labelled bad if the last number in its path is the
    id of a document labelled toxic or low quality.
    """
    doc_id = regexp_extract(host_and_path()[1], r"/([0-9]+)[^0-9]*$", 1).try_cast(
        "bigint"
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    is_bad = (col("toxic") == 1) | (col("quality") == 0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        col("doc_id").isNotNull()
    )
    labels = labels.groupBy(col("doc_id").cast("bigint")).agg(
        F.max(is_bad).alias("is_bad")
    )
    labelled = join_skewed(
        pages.withColumn("doc_id", doc_id), labels, ["doc_id"], "left"
    )
    return classify_urls(labelled, URL_RULES, col("is_bad"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with per-kind counts and a digest of the regex matches."""
    spans = col("spans")

    def count_spans(kind: str) -> Column:
        return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")

    pattern_spans = F.filter(spans, lambda span: span["kind"] != secret_scan.RANDOM)
    return secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS),
        sha2(secret_scan.format_spans(pattern_spans), 256).alias("base_sha256"),
        secret_scan.format_spans(spans).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, and whether it is in the holdout set."""
    docs = _load_documents(spark, data_dir).withColumn("held_out", _is_in_fold(0, of=5))
    return with_toxicity(docs, get_toxicity_model(spark, data_dir)).drop("text")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on all but a 25% holdout set."""
    is_holdout = _is_in_fold(2, of=4)
    train_docs = read_corpus_table(spark, data_dir, "documents").filter(~is_holdout)
    dictionaries = train_dictionaries(train_docs)
    return with_language(_load_documents(spark, data_dir), dictionaries).select(
        "doc_id",
        is_holdout.alias("held_out"),
        col("closest_language").alias("lang_pred"),
        "score",
        "margin",
        col("language").alias("lang_accepted"),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit Python worker memory and load the documents with enough partitions for parallelism."""
    limit_worker_memory(spark)
    return ensure_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
