"""Training corpus pipeline: quality filtering, document and substring deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except the last
preserves its input columns, even those whose names collide with its intermediate columns. All stages process texts
without truncation and return an empty result for empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, struct, when

from duebook.llm import (
    bpe,
    decontamination,
    jaccard_join,
    quality,
    queries,
    substring_dedup,
)
from duebook.llm.vocabularies import read_vocabulary
from duebook.sources.scratch import materialize, materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier: low-quality, toxic, null or blank texts.

    Documents scoring exactly 0.5 are kept. Duplicate rows are all kept or all dropped. Null ids and metadata are allowed.
    """
    return quality.filter_by_quality(docs, queries.train_quality_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster.

    Rows with a null id or no words are kept, as are all rows tied for the smallest id (such as duplicate rows).
    """
    return jaccard_join.remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that appear in an earlier document, and recompute ``n_chars`` for the modified texts.

    A document is dropped only if all its words were removed. Rows with a null id or null or empty text pass through
    unchanged. Rows that share an id (such as duplicate rows) are not deduplicated against each other.
    """
    packed_docs = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("given")
    )
    deduplicated = substring_dedup.remove_duplicate_spans(packed_docs)
    is_modified = col("n_removed") > 0
    columns = {name: col("given")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_docs = deduplicated.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered_docs.select(
        *(column.alias(name) for name, column in columns.items())
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept.

    Matching uses only the text, so null ids have no effect and duplicate rows are all kept or all dropped.
    Thresholds are inclusive: a passage exactly at a threshold counts as contamination.
    """
    return decontamination.remove_leaks(
        docs, queries.read_benchmark_items(spark, sf_dir)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, packed ``ids`` and the SHA-256 of the decoded text.

    Null and empty texts produce no tokens. Rows with null ids and duplicate rows are preserved. When BPE merges tie,
    the leftmost is applied first.
    """
    encoded = bpe.encode(
        docs, read_vocabulary(queries.WORD_TOKENIZER), with_decoded=True
    )
    return encoded.select(
        "doc_id", "n_tokens", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next one is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, encode_stage = (stage for _, stage in STAGES)
    with ExitStack() as cleanup_stack:
        for stage in filter_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
        return materialize(encode_stage(spark, docs, sf_dir))
