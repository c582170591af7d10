"""Corpus processing jobs. Each takes a Spark session and an input directory and applies one operator to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    try_element_at,
)

from tillhouse.llm import bpe
from tillhouse.llm.columns import in_fold, text_or_empty
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.language import (
    LanguageModels,
    fit_language_models,
    identify_languages,
)
from tillhouse.llm.packing import checksum_pieces, pack_documents
from tillhouse.llm.quality import QualityModel, fit_quality_model, score_quality
from tillhouse.llm.search import quantize, top_k_inner_products
from tillhouse.llm.sharding import record_size, write_shuffled_shards
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.llm.web.extraction import extract_main_text, fit_extractor
from tillhouse.sources.inputs import read_input_table
from tillhouse.sources.storage import output_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
NUM_SHARDS = 24
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 256, 50, 5
QUALITY_THRESHOLD = 0.3
# (held-out fold, number of folds) for each model. The held-out fold is excluded from training.
QUALITY_HOLD_OUT = (0, 5)
LANGUAGE_HOLD_OUT = (2, 4)
PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
END_ID = 1
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Reference queries for two of the jobs, in DuckDB SQL.
EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""
TOP_K_SEARCH_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % {QUERY_EVERY} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= {NEIGHBOURS}
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return find_exact_duplicates(read_input_table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing markup and boilerplate (menus, adverts and comments)."""
    pages = read_input_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its SimHash fingerprint and the smallest id among its near duplicates."""
    documents = read_input_table(spark, data_dir, "documents")
    return find_near_duplicates(
        documents, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shuffled shards with equal row counts and return a manifest of the written records."""
    shards_dir = output_path(spark, output_dir, "shards")
    return write_shuffled_shards(
        read_input_table(spark, data_dir, "documents"), shards_dir, NUM_SHARDS
    ).select(
        "doc_id",
        record_size("text").alias("size"),
        crc32(text_or_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product after quantisation."""
    embeddings = read_input_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_k_inner_products(
        vectors.where(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out from training."""
    documents = read_input_table(spark, data_dir, "documents")
    return score_quality(
        documents,
        train_quality_model(documents, read_input_table(spark, data_dir, "labels")),
    ).select(
        "doc_id",
        in_fold("doc_id", *QUALITY_HOLD_OUT).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its confidence score and whether it was held out from training."""
    documents = read_input_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *LANGUAGE_HOLD_OUT).alias("held_out")
    predictions = identify_languages(documents, train_language_models(documents))
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenised documents into training sequences and return each piece's position and token id checksum."""
    vocabulary = Vocabulary.load(PACKING_VOCABULARY, tokenizer_dir)
    documents = read_input_table(spark, data_dir, "documents")
    return checksum_pieces(
        pack_documents(documents, vocabulary, SEQUENCE_LENGTH, END_ID)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count, hashes of its ids and bytes, and characters covered."""
    vocabulary = Vocabulary.load(MULTILINGUAL_VOCABULARY, tokenizer_dir)
    encoded = bpe.encode(read_input_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        coalesce(try_element_at("token_ends", lit(-1)), lit(0)).alias("chars_covered"),
    )


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model on labels outside the held-out fold. The only metadata is ``n_chars``, if present."""
    train_labels = labels.where(~in_fold("doc_id", *QUALITY_HOLD_OUT))
    return fit_quality_model(
        documents,
        train_labels,
        metadata_columns=sorted({"n_chars"} & set(documents.columns)),
    )


def train_language_models(documents: DataFrame) -> LanguageModels:
    """Train the language models on documents outside the held-out fold."""
    return fit_language_models(documents.where(~in_fold("doc_id", *LANGUAGE_HOLD_OUT)))
