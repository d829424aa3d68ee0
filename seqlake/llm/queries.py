"""Predefined jobs that each apply one operator to a full table in `tables_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    bool_or,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
)

from seqlake.llm import (
    chat,
    fill_in_middle,
    hard_negatives,
    language_id,
    lm_scoring,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    url_filter,
    vector_search,
)
from seqlake.llm.tables import read_table
from seqlake.llm.texts import in_fold, text_or_empty
from seqlake.llm.url_rules import ALLOW, BLOCK, Rule
from seqlake.operators.skew import skew_safe_lookup
from seqlake.workspace import materialize

N_SHARDS = 16
SEQUENCE_TOKENS = 1024
END_ID = 2

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
# Keywords that flag a host as adult, gambling or spam, regardless of page content.
ABUSE_WORDS = tuple(
    "adult bets betting casino escort pills poker porn spam viagra xxx".split()
)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign documents to 16 shards by id, and report each assignment after adding a 17th."""
    text = text_or_empty().cast("binary")
    records = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(materialize(records), [1] * N_SHARDS)
    return sharded.withColumn(
        "grown_shard", sharding.rendezvous_shard("doc_id", [1] * (N_SHARDS + 1))
    )


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict on all of them."""
    documents = read_table(spark, tables_dir, "documents")
    is_held_out = in_fold(2, n_folds=4)
    model = language_id.train_model(documents.filter(~is_held_out))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def cyclic_weight(source: Column, rank: Column) -> Column:
    """Assign the repeating weights 1, 2, 3 to sources ordered by name."""
    return rank % 3 + 1


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words each document contributes to a reweighted corpus of the same size."""
    documents = read_table(spark, tables_dir, "documents")
    sizes = documents.select("doc_id", "source", mixing.word_count().alias("n_words"))
    plan = mixing.plan_mix(sizes, cyclic_weight, size=col("n_words"))
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies", "source"
    )


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute document quality metrics and apply per-language cutoffs calibrated on the labels."""
    documents = read_table(spark, tables_dir, "documents")
    columns = ["doc_id", *quality.MEASURES, "base_failed"]
    metrics = materialize(
        quality.compute_quality_metrics(documents).select(*columns, "lang")
    )
    calibration = quality.calibrate_cutoffs(
        metrics, read_table(spark, tables_dir, "labels")
    )
    return quality.apply_cutoffs(metrics, calibration).select(
        *columns, "kept", "worst_rule"
    )


def score_with_hmm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a hidden Markov language model on six sevenths of the documents and score them all."""
    documents = read_table(spark, tables_dir, "documents")
    return lm_scoring.score_documents(documents, held_out=in_fold(2, n_folds=7))


def format_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each conversation, then parse it back and hash its turns and loss text."""
    template = chat.ChatTemplate()
    formatted = chat.format_conversations(
        read_table(spark, tables_dir, "conversations"), template
    )
    return chat.digest_conversations(formatted, template)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens, with a checksum for each piece's ids."""
    pieces = packing.tokenize_into_pieces(
        read_table(spark, tables_dir, "documents"), SEQUENCE_TOKENS, END_ID
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents that share three quarters of their five-word shingles."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, tables_dir, "documents")
    )


def measure_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report per-document statistics for removing duplicate substrings of at least 200 bytes."""
    annotated = repeats.mark_repeats(read_table(spark, tables_dir, "documents"))
    n_removed = aggregate(
        "repeats", lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return annotated.select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        n_removed.cast("bigint").alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2(repeats.remaining_bytes(), 256).alias("kept_sha256"),
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top ten embeddings by inner product for every hundredth id."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return vector_search.top_inner_products(
        embeddings, is_query=col("vec_id") % 100 == 0
    )


def mine_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine five hard negatives for each of the top five positives of every hundredth id."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    triples = hard_negatives.mine_hard_negatives(
        embeddings, is_anchor=col("vec_id") % 100 == 0
    )
    return triples.drop("n_blocks_read")


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each page's `url` with an `is_bad` label, which is null if unknown.

    A URL is bad if its host contains a word in `ABUSE_WORDS`. Otherwise it inherits the label of
    the document whose id is in its path: bad if low-quality or toxic, good otherwise.
    """
    is_flawed = bool_or((col("quality") == 0) | (col("toxic") == 1)).alias("is_flawed")
    doc_id = regexp_extract("path", "/([0-9]++)", 1).try_cast("bigint").alias("doc_id")
    parsed_urls = url_filter.split_urls(pages).select("url", "host", doc_id)
    is_abusive = arrays_overlap(split("host", "[^a-z]+"), lit(list(ABUSE_WORDS)))
    labelled = skew_safe_lookup(
        parsed_urls, labels.groupBy("doc_id").agg(is_flawed), ["doc_id"]
    )
    return labelled.select("url", (is_abusive | col("is_flawed")).alias("is_bad"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each page's URL using `URL_RULES` or a tree model trained on the labelled pages."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    model = url_filter.train_model(
        label_urls(pages, read_table(spark, tables_dir, "labels"))
    )
    classified = url_filter.classify_urls(pages, model, URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "risk")


def rearrange_for_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to 90% of documents, and hash the output and the restored text."""
    return fill_in_middle.apply_fim(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(fill_in_middle.restore_text(), 256).alias("restored_sha256"),
    )
