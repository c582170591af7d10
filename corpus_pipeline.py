"""Build training sequences from raw documents: filter by language and quality, deduplicate, and pack.

Each stage takes a Spark session, the previous stage's output, and the input directory. Every stage except the last
returns a subset of its input rows with the schema unchanged. Empty input produces empty output at every stage.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from tillhouse.llm import jobs
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.language import identify_languages
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import score_quality
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.stages import StageStore
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.session import start_session
from tillhouse.sources.inputs import read_input_table
from tillhouse.sources.storage import scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the language models, including those whose text is null or has no letters.

    The models are trained on the input documents. Documents with a null ``lang`` are scored like any other.
    """
    predictions_df = identify_languages(
        _wrap_document(docs, "text"), jobs.train_language_models(docs)
    )
    return predictions_df.where(~col("rejected")).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on ``labels`` and drop documents below the threshold. Keep all if there are no labels."""
    model = jobs.train_quality_model(docs, read_input_table(spark, sf_dir, "labels"))
    scored_df = score_quality(
        _wrap_document(docs, "text", *model.metadata_columns), model
    )
    return scored_df.where(col("score") >= jobs.QUALITY_THRESHOLD).select("document.*")


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id``. Null text is treated as empty."""
    keyed_df = _add_document_key(docs)
    return _deduplicate_by_key(
        keyed_df, find_exact_duplicates(keyed_df, id_column="key").where("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each group of linked SimHash fingerprints: the one with the smallest ``doc_id``."""
    keyed_df = _add_document_key(docs)
    components_df = find_near_duplicates(
        keyed_df,
        "key",
        shingle_words=jobs.SHINGLE_WORDS,
        max_distance=jobs.MAX_BIT_DISTANCE,
    )
    return _deduplicate_by_key(
        keyed_df, components_df.where(col("key") == col("component_id"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a training sequence."""
    return pack_documents(
        docs,
        Vocabulary.load(jobs.PACKING_VOCABULARY),
        jobs.SEQUENCE_LENGTH,
        jobs.END_ID,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet.

    Outputs are persisted in ``output_dir`` if given, otherwise in the cluster's shared scratch directory. A rerun
    with the same input and ``output_dir`` resumes after the last completed stage.
    """
    docs = read_input_table(spark, sf_dir, "documents")
    store = StageStore(spark, output_dir or scratch_path(spark, "corpus"))
    if output_dir:
        store.claim_for(sf_dir, ["documents", "labels"])
    for name, stage in STAGES:
        docs = store.result(name, partial(stage, spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="the folder for the results of the stages")
    args = parser.parse_args(arguments)
    spark = start_session()
    run(spark, args.data_dir, args.output_dir)
    StageStore(spark, args.output_dir).report([name for name, _ in STAGES]).show(
        truncate=False
    )


def _wrap_document(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select ``input_columns`` plus the full row as a ``document`` struct, so added columns cannot overwrite it."""
    return docs.select(struct("*").alias("document"), *input_columns)


def _add_document_key(docs: DataFrame) -> DataFrame:
    """Add a composite ``key`` that sorts by ``doc_id``, nulls first. Its text hash disambiguates null or duplicate ids."""
    key_type = f"struct<doc_id: {dict(docs.dtypes)['doc_id']}, text_hash: bigint>"
    key = struct("document.doc_id", xxhash64(text_or_empty("text"))).cast(key_type)
    return _wrap_document(docs, "text").withColumn("key", key)


def _deduplicate_by_key(keyed_df: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return one document for each key in ``chosen``.

    Duplicates are combined map-side and the join reuses that partitioning, so the text is shuffled only once.
    """
    return (
        keyed_df.dropDuplicates(["key"])
        .join(chosen.select("key").distinct(), "key")
        .select("document.*")
    )


if __name__ == "__main__":
    main()
