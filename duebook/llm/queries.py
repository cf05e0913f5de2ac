"""Queries that run each corpus operator with its standard parameters on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
)

from duebook.llm import (
    bpe,
    decontamination,
    language_id,
    quality,
    sharding,
    spot_signatures,
    vector_search,
)
from duebook.llm.digests import digest_ids
from duebook.llm.jaccard_join import jaccard_join
from duebook.llm.periodic_runs import find_runs, most_repeated_run
from duebook.llm.prefix_trie import PrefixTrie, prefix_trie
from duebook.llm.substring_dedup import remove_duplicate_spans
from duebook.llm.token_counts import count_tokens
from duebook.llm.token_store import TokenStore
from duebook.llm.vocabularies import read_vocabulary
from duebook.sources.scratch import materialize, new_scratch_location

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.to_question_answer_pairs(
        read_table(spark, data_dir, "benchmark")
    )


def train_quality_model(docs_df: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a classifier on the ``labels`` table to reject low-quality or toxic documents."""
    faults = {"low_quality": col("quality") == 0, "toxic": col("toxic") == 1}
    return quality.train(
        docs_df, read_table(docs_df.sparkSession, data_dir, "labels"), faults
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item, with the match evidence."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_benchmark_items(spark, data_dir)
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shard row counts differ by at most one.

    Null text is treated as empty: its size is 1 and its checksum is 0.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_stats_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(doc_stats_df, shards).selectExpr(
        *doc_stats_df.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50, scale: int = 256
) -> DataFrame:
    """Find the top-k neighbours by fixed-point dot product for each embedding whose id is divisible by ``every``."""
    vector = vector_search.to_fixed_point(col("embedding"), scale)
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    index_df = materialize(vector_search.build_index(vectors_df))
    return vector_search.search(
        index_df, vectors_df.filter(col("vec_id") % every == 0), k
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and span count, holding out a quarter of the documents from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    predictions_df = language_id.identify_languages(
        docs_df, language_id.train(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context window of ``limit`` tokens."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        read_vocabulary(PIECE_MODEL, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def deduplicated_substrings(
    spark: SparkSession, data_dir: str, min_words: int = 13
) -> DataFrame:
    """Count the words in each document that duplicate a span of an earlier document, and hash the remaining words."""
    deduplicated_df = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words
    )
    remaining_words = regexp_extract_all(coalesce("text", lit("")), lit(WORD), 0)
    return deduplicated_df.withColumn("kept", remaining_words).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    end_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, and read back each document's offset, length and checksum."""
    store = TokenStore(spark, new_scratch_location(spark).path)
    store.write(
        read_table(spark, data_dir, "documents"),
        read_vocabulary(BYTE_TOKENIZER, tokenizer_dir),
        end_id,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    docs_df = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs_df, read_vocabulary(WORD_TOKENIZER, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents")).classes


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is neither low-quality nor toxic, and whether to keep it."""
    docs_df = read_table(spark, data_dir, "documents")
    return quality.score(docs_df, train_quality_model(docs_df, data_dir))


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose SpotSigs fingerprints have a similarity of at least 0.75."""
    return spot_signatures.match_documents(read_table(spark, data_dir, "documents"))


def build_edit_report(versions_df: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Report the fingerprint similarity of each ``text`` to its ``edited_text`` and ``next_text``.

    Similarities below ``threshold`` are pruned and reported as 0.
    """
    similarities_df = spot_signatures.compare_versions(
        versions_df, ["edited", "next"], threshold
    )
    return similarities_df.select(
        "doc_id",
        length(coalesce("text", lit(""))).cast("long").alias("n_chars"),
        sha2(coalesce("edited_text", lit("")), 256).alias("edited_sha256"),
        *(
            spot_signatures.fingerprint_to_hex(col(name)).alias(name)
            for name in ("fingerprint", "edited_fingerprint")
        ),
        "near_edited",
        "near_next",
    )


def build_periodic_run_report(docs_df: DataFrame) -> DataFrame:
    """Report each document's periodic run count, most repeated run, and digests of its runs and collapsed text."""
    runs_df = find_runs(docs_df).withColumn("strongest", most_repeated_run(col("runs")))
    serialized_runs = expr(
        "transform(runs, run -> concat(concat_ws(',', run.start, run.length, run.period), '\\n'))"
    )
    return runs_df.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length DIV strongest.period AS exponent_milli"),
        sha2(array_join(serialized_runs, ""), 256).alias("runs_sha256"),
        sha2(array_join(regexp_extract_all("text", lit(WORD), 0), " "), 256).alias(
            "collapsed_sha256"
        ),
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's word sequences that repeat at least four times in a row, and locate the most repeated."""
    return build_periodic_run_report(read_table(spark, data_dir, "documents"))


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Report each node, keyed by minimum ``conv_id`` and depth, with a digest of the conversation ids that end there."""
    ending_digests_df = digest_ids(trie.endings, "node", "conv_id")
    digest = coalesce("sha256", sha2(lit(""), 256))
    return (
        trie.nodes.join(ending_digests_df, "node", "left")
        .withColumn("ends_sha256", digest)
        .drop("node", "parent", "sha256")
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, its conversation count, and the tokens saved by caching its subtree."""
    return build_trie_report(prefix_trie(read_table(spark, data_dir, "conversations")))
