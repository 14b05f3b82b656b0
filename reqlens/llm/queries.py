"""Each operator applied to a whole table of a folder, with its result in digest columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlens.llm import exact_dedup, language_id, language_model, mixing, near_dedup, packing, page_text, sharding
from reqlens.llm import simhash_dedup, substring_dedup, token_alignment, vector_search
from reqlens.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _fold(id_: str, folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text; fold 0 for a null id."""
    return F.coalesce(F.crc32(F.col(id_).cast("string").cast("binary")) % folds, F.lit(0))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents")).drop("row_key")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with its text."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents")).drop("row_key")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the component that shingle overlaps of 75% and more link it to."""
    found = near_dedup.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, with a tenth of them held out of training."""
    return language_model.score_texts(_table(spark, folder, "documents"), _fold("doc_id", 10) == 0).drop("row_key")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of weighted sources takes from every document."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = page_text.main_texts(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a passage of 20 words found earlier in the corpus."""
    found = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and shuffled place of every document among 16 shards, and its shard among 17."""
    text = F.coalesce("row.text", F.lit(""))
    return sharding.shuffle_into_shards(_table(spark, folder, "documents"), 16).select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("row.doc_id"), 17).alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, against all vectors."""
    return vector_search.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with a quarter of them held out of training."""
    docs, held_out = _table(spark, folder, "documents"), _fold("doc_id", 4) == 2
    found = language_id.identify_languages(docs, ~held_out, carry=["doc_id"]).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its SimHash fingerprint and the component that close fingerprints link it to."""
    return simhash_dedup.simhash_duplicates(_table(spark, folder, "documents")).drop("row_key")


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how the tokens of two tokenizers are linked, and how common the links are."""
    index = token_alignment.index_documents(_table(spark, folder, "documents"))
    return token_alignment.align_documents(index).drop("row_key")
