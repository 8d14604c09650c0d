"""Preprocess raw documents into packed training sequences.

    spark-submit corpus_pipeline.py FOLDER OUTPUT

``FOLDER`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the
full output of the previous stage and is materialized before the next one starts. All stages except
the last preserve their input columns, regardless of name. Null text is treated as empty, long
texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, zeroifnull

from riskgrove.llm import queries
from riskgrove.llm.decontamination import drop_contaminated
from riskgrove.llm.near_duplicates import drop_near_duplicates
from riskgrove.llm.packing import pack_documents
from riskgrove.llm.pseudonyms import pseudonymize
from riskgrove.llm.toxicity import drop_toxic
from riskgrove.llm.vocabularies import vocabulary_path
from riskgrove.llm.workers import limit_worker_memory
from riskgrove.session import build_session
from riskgrove.sources.scratch import materialize
from riskgrove.sources.tables import ensure_parallelism


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with toxicity >= 0.5, using a model trained on the folder's labelled documents."""
    limit_worker_memory(spark)
    return drop_toxic(
        ensure_parallelism(docs), queries.get_toxicity_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster."""
    limit_worker_memory(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item, even a lightly edited one."""
    limit_worker_memory(spark)
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize ``text`` and adjust ``n_chars`` by the change in length, keeping all rows."""
    nested_df = docs.select("text", struct("*").alias("row"))
    row_struct = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length_delta = zeroifnull(length("text") - length("row.text"))
        row_struct = row_struct.withField("n_chars", col("row.n_chars") + length_delta)
    pseudonymized_df = pseudonymize(nested_df, queries.get_pseudonym_key(spark))
    return pseudonymized_df.select(row_struct.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    limit_worker_memory(spark)
    chunks_df = pack_documents(
        docs, vocabulary_path(queries.PACKING_VOCABULARY), queries.END_ID
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("riskgrove-corpus")
    if queries.get_pseudonym_key(spark) == queries.DEMO_KEY:
        parser.error(f"set {queries.PSEUDONYM_KEY_SETTING} to a key of your own")
    run(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
