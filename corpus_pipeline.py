"""Convert raw documents to token files: language filtering, near-deduplication, decontamination, mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``. Each result is checkpointed to ``spark.checkpoint.dir`` so that executor loss never
recomputes a completed stage; a checkpoint is deleted once the next is written. The input may be empty or contain nulls
in any column, duplicate rows or extra columns; each operator documents how it handles these cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cellarbook.llm.decontamination import drop_contaminated
from cellarbook.llm.documents import read_table
from cellarbook.llm.jobs import build_standard_mix, write_token_files
from cellarbook.llm.language import filter_by_language
from cellarbook.llm.language_model import fit_language_model
from cellarbook.llm.simhash import drop_near_duplicates
from cellarbook.sources.filesystem import TemporaryFolder, join
from cellarbook.sources.scratch import checkpoint_dir, releasing_shuffles, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose detected language appears in the ``lang`` column, and set ``lang`` to that language.

    Null texts and texts without words are dropped. The result is empty if there are no labelled documents to train on.
    """
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping one row with the smallest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its word budget, emitting one row per sampled copy and truncating the last to fit."""
    return (
        build_standard_mix(docs)
        .documents()
        .withColumn("n_chars", length("text").cast("long"))
    )


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write token IDs for all rows, including duplicates, and return each row's offset and checksum from the files."""
    return write_token_files(docs, output)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Write token files to ``output``, or scratch space by default."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    *preprocessing_stages, (_, final_stage) = STAGES
    for _, transform in preprocessing_stages:
        previous_checkpoint = checkpoint
        checkpoint = TemporaryFolder(spark, checkpoint_dir(spark))
        with scratch_scope(), releasing_shuffles(spark):
            transform(spark, docs, sf_dir).write.parquet(
                join(checkpoint.path, "documents.parquet")
            )
        docs = read_table(spark, checkpoint.path, "documents")
        if previous_checkpoint:
            previous_checkpoint.remove()
    return final_stage(spark, docs, sf_dir, output=output)
