"""Queries that run the corpus operators. Each takes a SparkSession and a data directory path."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.llm import bpe, neighbours, packing, simhash, substring_dedup, warc
from swipesift.llm.quality import QualityModel
from swipesift.llm.tables import labelled_sample, read_corpus_table, read_documents
from swipesift.llm.toxicity import ToxicityModel
from swipesift.llm.url_filter import ALLOW, BLOCK, GlobRule, SiteRule, classify_urls
from swipesift.sources.workspace import new_scratch_path

# Crawl policy: allow/block rules by site and path, plus hosts to block when no site rule matches.
SITE_RULES = (
    SiteRule(ALLOW, "org"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)
SPAM_HOSTS = ("*casino*", "*poker*", "*-bets.*", "*-pills.*")
SPAM_RULES = tuple(
    GlobRule(BLOCK, host + path) for host in SPAM_HOSTS for path in ("", "/*")
)

# Maximum number of documents labeled high quality to use as the trusted corpus.
MAX_TRUSTED_DOCUMENTS = 20_000

# Vectors whose ID is a multiple of this value are used as query vectors.
QUERY_ID_STEP = 100


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = packing.pack_sequences(read_corpus_table(spark, data_dir, "documents"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC, by default in the shared workspace, and read the records back."""
    archive_dir = output_dir or new_scratch_path(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return bpe.decode(bpe.encode(read_documents(spark, data_dir))).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's verdict and the matching rule for each page."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), SITE_RULES, SPAM_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal stats and output digest."""
    deduplicated = substring_dedup.remove_repeats(read_documents(spark, data_dir))
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest doc_id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors of every 100th vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, log-likelihood ratio and filter flags."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return (
        QualityModel.fit(docs, trusted_documents(spark, data_dir))
        .judge(docs)
        .drop("text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and whether it is in the holdout set."""
    scored = toxicity_model(spark, data_dir).score(read_documents(spark, data_dir))
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def trusted_documents(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_TRUSTED_DOCUMENTS
) -> DataFrame:
    """Return a sample of the documents in `data_dir` that are labeled high quality."""
    positive_labels = read_corpus_table(spark, data_dir, "labels").where(
        F.col("quality") == 1
    )
    return labelled_sample(
        read_documents(spark, data_dir), positive_labels, "quality", max_rows
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on `data_dir`, holding out a quarter of the labels for testing."""
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~_is_holdout())
    return ToxicityModel.fit(read_documents(spark, data_dir), train_labels)


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
