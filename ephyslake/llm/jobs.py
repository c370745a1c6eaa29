"""Every job of this package as a function of (spark, data_dir) that returns a DataFrame.

``data_dir`` is a folder of Parquet tables: documents (doc_id, text, ...), pages (page_id, url,
html) and embeddings (vec_id, embedding). Each job works on every row of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ephyslake.llm import alignment, fingerprints, language, negatives, packing, passages, pieces, quality, sharding, similar, urls, vectors
from ephyslake.llm.tables import read_table, read_vocabulary


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    ledger = quality.rule_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"), "failure_bits",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together, with their place in the shard."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id", "text", shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


#: Allowed and blocked places, by host and start of the path.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that decided; BLOCKED_HOSTS can name a list of unwanted hosts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES, urls.blocked_hosts(spark)).select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products, in steps of 1/1024 per component, for every hundredth embedding against all."""
    whole = vectors.scaled_integers(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding", 1024)
    return vectors.top_products(whole, lambda key: F.col(key) % 100 == 0, k=10)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every tokenized document lies in sequences of at most 2048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_pieces(packing.tokenized_pieces(docs, read_vocabulary("byte_bpe_50k.tiktoken"), room=2048), room=2048)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word n-grams are at least 85 % alike."""
    return similar.similar_documents(read_table(spark, data_dir, "documents"), width=4, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of 50 words and more that repeat, exactly or nearly, passages of earlier documents."""
    return passages.repeated_ranges(passages.repeated_passages(read_table(spark, data_dir, "documents")))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from the nine tenths that aren't held out."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10
    return language.score_documents(read_table(spark, data_dir, "documents"), fold != 0, read_vocabulary("piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.encode_documents(read_table(spark, data_dir, "documents"), read_vocabulary("piece_bpe_32k.model"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of a version with its last quarter replaced, and how alike they are."""
    return fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary meet in every document."""
    vocabularies = read_vocabulary("byte_bpe_50k.tiktoken"), read_vocabulary("piece_bpe_32k.model")
    return alignment.align_tokenizers(read_table(spark, data_dir, "documents"), *vocabularies)


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, in steps of 1/256 per component; every seventh row has its label moved on by one."""
    rows = vectors.scaled_integers(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"), "embedding", 256)
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(rows.withColumn("label", moved), lambda key: key % 50 == 0)
