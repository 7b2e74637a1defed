"""Jobs that run each corpus operator on the `documents` or `pages` table in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm import (
    mixing,
    packing,
    passages,
    personal_data,
    quality,
    secret_scan,
    wrappers,
)
from adloom.llm.runtime import repartition_if_small, get_vocabulary_path
from adloom.llm.simhash_dedup import find_near_duplicate_groups
from adloom.llm.spans import count_spans_of_kind, format_spans
from adloom.llm.tokenizing import count_tokens
from adloom.sources.inputs import get_input_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning small inputs to use all cores."""
    return repartition_if_small(
        spark.read.parquet(get_input_path(data_dir, table_name))
    )


def build_repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words that are near-duplicates of one in an earlier document."""
    return passages.find_repeated_passages(read_table(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir)).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def build_repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality filter."""
    count_columns = [
        name
        for name in quality.QUALITY_METRICS
        if name not in quality.MAX_REPETITION_FRACTIONS
    ]
    return quality.score_documents(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "row.doc_id",
        *count_columns,
        "base_failed",
        "kept",
        *quality.MAX_REPETITION_FRACTIONS,
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain PII or terms that disclose it."""
    findings = personal_data.find_personal_data(read_table(spark, data_dir))
    return findings.select("doc_id", *_span_summary(list(personal_data.PATTERNS)))


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed `max_tokens`."""
    tokenizer_path = get_vocabulary_path(TRAINING_TOKENIZER, tokenizer_dir)
    return count_tokens(read_table(spark, data_dir), tokenizer_path).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to meet the target source weights."""
    weighting = mixing.cyclic_weights(*SOURCE_WEIGHTS)
    return mixing.plan_mix(read_table(spark, data_dir), weighting).drop("row_key")


def build_packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a 4096-token training sequence."""
    tokenizer_path = get_vocabulary_path(TRAINING_TOKENIZER, tokenizer_dir)
    return packing.pack_documents(
        read_table(spark, data_dir), tokenizer_path, END_OF_DOCUMENT_ID
    )


def secret_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the spans in each document that contain credentials or random keys."""
    vocabulary_path = get_vocabulary_path(SECRET_VOCABULARY, tokenizer_dir)
    findings = secret_scan.find_secrets(read_table(spark, data_dir), vocabulary_path)
    return findings.select("doc_id", *_span_summary(list(secret_scan.SHAPED_KINDS)))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing site boilerplate."""
    texts = wrappers.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def _span_summary(pattern_kinds: list[str]) -> list[Column]:
    """Build columns for per-kind counts, a hash of pattern-matched spans, and all spans as text."""
    spans = F.col("spans")
    pattern_spans = F.filter(spans, lambda span: span["kind"].isin(pattern_kinds))
    return [
        *(
            count_spans_of_kind(spans, kind).alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
