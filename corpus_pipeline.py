"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a session, the previous stage's output and the input table directory. All stages
but the last preserve their input columns. Null text is treated as empty, so the first stage drops
it and the others pass it through.

Stages that use Python workers lower the session's Arrow batch size, unless it is already set.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from assaynet.llm import bpe, decontamination, jaccard_join, quality_rules, secret_scan
from assaynet.llm.chunks import vocabulary_path
from assaynet.llm.frames import scratch, materialise
from assaynet.llm.queries import RANKS_FILE
from assaynet.llm.tables import read_table, read_texts

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the current quality policy."""
    return _filter_and_unwrap(
        quality_rules.with_quality_metrics(_wrap_in_struct(docs)),
        quality_rules.CURRENT_POLICY.keeps(),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id from each group of exact and near duplicates."""
    _limit_arrow_batch_size(spark)
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain text from a benchmark item."""
    _limit_arrow_batch_size(spark)
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.with_contamination(_wrap_in_struct(docs), benchmark_df)
    return _filter_and_unwrap(flagged_df, ~col("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No documents are dropped."""
    return secret_scan.redact(docs).withColumn("n_chars", length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its BPE token ``ids`` and the token count ``n_tokens``."""
    _limit_arrow_batch_size(spark)
    encoded_df = bpe.encode(docs, bpe.read_ranks(vocabulary_path(RANKS_FILE)))
    return encoded_df.withColumn("n_tokens", size("ids").cast("long")).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising to Parquet between stages."""
    docs = read_texts(spark, sf_dir, "documents")
    *cleaning_stages, (last_stage_name, last_stage) = STAGES
    with scratch(spark, "corpus-stages") as write_intermediate:
        for _, stage in cleaning_stages:
            docs = write_intermediate(stage(spark, docs, sf_dir))
        return materialise(last_stage(spark, docs, sf_dir), last_stage_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.tables).write.parquet(args.output)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless it is already set on the session.

    Each task holds several off-heap copies of a batch, while native Spark stages fill the heap.
    With Spark's default batches of up to 64 MB, small executors lack the memory for both.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "3m")


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct next to ``text`` so added columns cannot overwrite input ones."""
    return docs.select(struct("*").alias("row"), "text")


def _filter_and_unwrap(wrapped_df: DataFrame, condition: Column) -> DataFrame:
    return wrapped_df.filter(condition).select("row.*")


if __name__ == "__main__":
    main()
