"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve their input columns, regardless of name. Empty input produces empty output,
and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm import jobs, mixing, packing, quality, secret_scan, simhash_dedup
from adloom.llm.runtime import repartition_if_small, stored_steps, get_vocabulary_path
from adloom.scratch import IterationState, scratch_scope
from adloom.sources.inputs import get_input_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents. Duplicates are kept or dropped together."""
    return quality.drop_low_quality(repartition_if_small(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near duplicates, choosing the lowest `doc_id` (nulls last)."""
    return simhash_dedup.drop_near_duplicates(
        repartition_if_small(docs), shingle_words=4, max_distance=4
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and update `n_chars`. All rows and nulls are preserved."""
    return secret_scan.redact_secrets(
        repartition_if_small(docs), get_vocabulary_path(jobs.SECRET_VOCABULARY)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times to match the target source weights. Null counts as a source."""
    return mixing.mix_documents(
        repartition_if_small(docs), mixing.cyclic_weights(*jobs.SOURCE_WEIGHTS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences. Duplicate rows are packed once per occurrence."""
    tokenizer_path = get_vocabulary_path(jobs.TRAINING_TOKENIZER)
    return packing.pack_documents(
        repartition_if_small(docs), tokenizer_path, jobs.END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet.

    A stage's files are deleted once the next stage is written, so at most two copies of the corpus
    exist at a time.
    """
    docs = spark.read.parquet(get_input_path(sf_dir, "documents"))
    with stored_steps(spark) as materialize:
        state = IterationState()
        for _, stage in STAGES[:-1]:
            with scratch_scope():
                docs, _ = state.store(stage(spark, docs, sf_dir), F.lit(True))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
