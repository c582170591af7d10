"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), with counting and estimation in Spark.

    P(c | context) = share(context + c) + backoff(context) * P(c | context without its first character)

``share`` is the discounted probability: the discounted count divided by the context's total count. ``backoff`` is
the remaining probability mass. Lower orders use continuation counts: the number of distinct characters that
precede an n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    expr,
    left,
    lit,
    log2,
    right,
    sequence,
    struct,
    when,
)

from tillhouse.llm.batches import prepare_workers, release_memory, get_row_slices
from tillhouse.llm.ngrams import (
    iter_ngram_blocks,
    hash_ngrams,
    to_code_points,
    to_strings,
)
from tillhouse.session import create_small_df
from tillhouse.sources.storage import materialize

# All models back off to the same uniform distribution so that their cross-entropies are comparable.
ALPHABET_SIZE = 1 << 17

_MAX_BUFFERED_COUNTS = 1 << 19
_COUNTS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class HashTable:
    """A lookup table with 64-bit keys, stored as parallel arrays sorted by key."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        """Build a table by summing the values for each distinct key."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return cls(unique_keys, np.bincount(inverse, values))

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key by binary search, returning 0 for missing keys."""
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], 0)


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model for one language.

    ``shares`` holds the discounted probabilities of n-grams of all orders, and ``spent`` holds their sum per context.
    """

    shares: HashTable
    spent: HashTable

    @classmethod
    def of(cls, entries: pa.Table) -> "CharacterModel":
        """Build a model from rows with ``gram``, ``n`` and ``share``. Pruned probability mass goes to the backoff."""
        entries = entries.sort_by([("n", "ascending"), ("gram", "ascending")])
        orders = pc.unique(entries["n"]).to_pylist()
        ngrams_by_order = [
            to_code_points(entries.filter(pc.field("n") == n)["gram"], n)
            for n in orders
        ]
        probs = entries["share"].to_numpy()
        return cls(
            HashTable.of_sums(
                np.concatenate([hash_ngrams(ngrams) for ngrams in ngrams_by_order]),
                probs,
            ),
            HashTable.of_sums(
                np.concatenate(
                    [hash_ngrams(ngrams[:, :-1]) for ngrams in ngrams_by_order]
                ),
                probs,
            ),
        )


@dataclass(frozen=True)
class ModelTable:
    """Models too large to broadcast, stored as a DataFrame with ``lang``, ``n``, ``gram`` and ``share``.

    Iterating over the table yields its languages.
    """

    languages: list[str]
    entries: DataFrame

    def __iter__(self) -> Iterator[str]:
        return iter(self.languages)

    def cross_entropies(self, texts: DataFrame, order: int) -> DataFrame:
        """Compute per-language ``entropies`` and the ``length`` of each ``text`` that contains a letter.

        Each text must have a unique binary ``key``, which identifies it in the result.
        """
        prepare_workers(texts.sparkSession)
        counts = texts.mapInArrow(
            lambda batches: _count_ngrams_per_text(batches, order),
            "key binary, gram string, uses long",
        )
        counts = materialize(counts, "text-grams")
        ngram_bits = materialize(
            self._bits(counts.select("gram").distinct(), order), "gram-bits"
        )
        length = F.sum("uses")
        entropies = [
            F.sum(col("uses") * col("bits")[i]) / length
            for i in range(len(self.languages))
        ]
        by_text = counts.join(ngram_bits, "gram").groupBy("key")
        return by_text.agg(array(*entropies).alias("entropies"), length.alias("length"))

    def _bits(self, ngrams: DataFrame, order: int) -> DataFrame:
        """Compute ``bits``, the negative log2 probability of each ``gram`` per language.

        Each order joins only distinct suffixes, which avoids skewed join keys.
        """
        uniform = [(lang, "", 1 / ALPHABET_SIZE) for lang in self.languages]
        probs = create_small_df(
            ngrams.sparkSession, uniform, "lang string, gram string, probability double"
        )
        probability = expr(
            "coalesce(share, 0) + (1 - coalesce(spent, 0)) * probability"
        ).alias("probability")
        for n in range(1, order + 1):
            context = left("gram", lit(n - 1))
            backoff_ngram = right("gram", lit(n - 1))
            entries = self.entries.where(col("n") == n)
            context_mass = entries.groupBy("lang", context.alias("context")).agg(
                F.sum("share").alias("spent")
            )
            suffixes = ngrams.select(right("gram", lit(n)).alias("gram")).distinct()
            suffixes = suffixes.withColumns(
                {"context": context, "shorter": backoff_ngram}
            )
            suffixes = suffixes.join(
                probs.withColumnRenamed("gram", "shorter"), "shorter"
            )
            suffixes = suffixes.join(entries, ["lang", "gram"], "left").join(
                context_mass, ["lang", "context"], "left"
            )
            probs = suffixes.select("lang", "gram", probability)
        by_language = array_sort(
            collect_list(struct("lang", (-log2("probability")).alias("bits")))
        )
        return probs.groupBy("gram").agg(by_language["bits"].alias("bits"))


def probabilities(
    models: list[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """For each model, yield the probability of each n-gram's last character given its context."""
    suffixes = [ngrams[:, -n:] for n in range(1, ngrams.shape[1] + 1)]
    hashes_by_order = [
        [np.unique(hash_ngrams(x), return_inverse=True) for x in (s, s[:, :-1])]
        for s in suffixes
    ]
    for model in models:
        probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for (ngram_keys, ngram_idx), (context_keys, context_idx) in hashes_by_order:
            probs = (
                model.shares.get(ngram_keys)[ngram_idx]
                + (1 - model.spent.get(context_keys))[context_idx] * probs
            )
        yield probs


def cross_entropies(
    models: list[CharacterModel], texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (texts, models) matrix of cross-entropies in bits per character, and each text's normalised length."""
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts), np.int64)
    for block in iter_ngram_blocks(texts, order):
        lengths[block.texts] += np.diff(block.starts, append=len(block.uses))
        for model_idx, probs in enumerate(probabilities(models, block.grams)):
            bits[block.texts, model_idx] -= np.add.reduceat(
                np.log2(probs).take(block.uses), block.starts
            )
    return bits / np.maximum(lengths, 1)[:, None], lengths


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count the occurrences (``uses``) of each ``gram`` in the ``text`` column, grouped by ``lang`` and ``part``."""
    prepare_workers(texts.sparkSession)
    schema = "lang string, part string, gram string, uses long"
    partial_counts = texts.mapInArrow(
        lambda batches: _count_ngrams_in_partition(batches, order), schema
    )
    return partial_counts.groupBy("lang", "part", "gram").agg(
        F.sum("uses").alias("uses")
    )


def estimate_models(
    counts: DataFrame, order: int, max_entries: int
) -> dict[str, CharacterModel]:
    """Estimate one model per language from the full output of ``count_ngrams``, then prune the models.

    Pruning keeps the top ``max_entries`` n-grams across all languages and orders, ranked by relative frequency
    within their language. Pruned probability mass goes to the backoff. This bounds the amount of data collected
    to the driver and broadcast.
    """
    entries = _build_model_entries(counts, order)
    top_entries = entries.orderBy(
        (col("uses") / col("all")).desc(), "n", "lang", "gram"
    ).limit(max_entries)
    top_entries = top_entries.select("lang", "n", "gram", "share").toArrow()
    languages = sorted(pc.unique(top_entries["lang"]).to_pylist())
    return {
        lang: CharacterModel.of(top_entries.filter(pc.field("lang") == lang))
        for lang in languages
    }


def estimate_unpruned_models(
    counts: DataFrame, order: int, max_entries: int
) -> dict[str, CharacterModel] | ModelTable:
    """Estimate models that keep every n-gram from ``count_ngrams``.

    Return in-memory models for up to ``max_entries`` n-grams, and a ``ModelTable`` otherwise.
    """
    if _all_order_ngram_counts(counts, order).count() <= max_entries:
        return estimate_models(counts, order, max_entries)
    entries = materialize(
        _build_model_entries(counts, order).select("lang", "n", "gram", "share"),
        "gram-shares",
    )
    return ModelTable(
        sorted(row.lang for row in entries.select("lang").distinct().collect()), entries
    )


def _all_order_ngram_counts(counts: DataFrame, order: int) -> DataFrame:
    n = col("n")
    suffixes = counts.withColumn("n", explode(sequence(lit(1), lit(order))))
    ngrams = suffixes.groupBy("lang", "n", right("gram", n).alias("gram")).agg(
        F.sum("uses").alias("uses"),
        count_distinct(right("gram", n + 1)).alias("predecessors"),
    )
    return ngrams.withColumn(
        "count", when(n == order, col("uses")).otherwise(col("predecessors"))
    )


def _build_model_entries(counts: DataFrame, order: int) -> DataFrame:
    n = col("n")
    ngrams = _all_order_ngram_counts(counts, order)
    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    order_stats = ngrams.groupBy("lang", "n").agg(
        (n1 / (n1 + 2 * n2)).alias("discount"), F.sum("uses").alias("all")
    )
    # Window partitions are bounded: a context has at most one row per following character.
    context_total = F.sum("count").over(Window.partitionBy("lang", left("gram", n - 1)))
    discounted_prob = (col("count") - col("discount")) / context_total
    return ngrams.join(order_stats, ["lang", "n"]).withColumn("share", discounted_prob)


def _count_ngrams_per_text(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in get_row_slices(batch["text"])
    ):
        for block in iter_ngram_blocks(rows["text"].to_pylist(), order):
            occurrence_text_idx = np.repeat(
                block.texts, np.diff(block.starts, append=len(block.uses))
            )
            pair_keys, counts = np.unique(
                occurrence_text_idx * len(block.grams) + block.uses, return_counts=True
            )
            text_idx, ngram_idx = np.divmod(pair_keys, len(block.grams))
            keys = {
                "key": rows["key"].take(text_idx),
                "gram": to_strings(block.grams).take(ngram_idx),
            }
            yield from pa.table({**keys, "uses": counts}).to_batches(_COUNTS_PER_BATCH)
    release_memory()


def _count_ngrams_in_partition(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    buffered_counts: list[pa.Table] = []
    for batch in batches:
        for row_slice in get_row_slices(batch["text"]):
            buffered_counts += _count_ngrams_in_slice(batch[row_slice], order)
            if sum(map(len, buffered_counts)) > _MAX_BUFFERED_COUNTS:
                yield from _merge_counts(buffered_counts)
                buffered_counts = []
    if buffered_counts:
        yield from _merge_counts(buffered_counts)
    release_memory()


def _count_ngrams_in_slice(rows: pa.RecordBatch, order: int) -> Iterator[pa.Table]:
    groups: dict[tuple[str, str], list[str]] = {}
    for row in rows.to_pylist():
        groups.setdefault((row["lang"], row["part"]), []).append(row["text"])
    for (lang, split), texts in groups.items():
        for block in iter_ngram_blocks(texts, order):
            keys = {
                "lang": pa.repeat(lang, len(block.grams)),
                "part": pa.repeat(split, len(block.grams)),
            }
            yield pa.table(
                {
                    **keys,
                    "gram": to_strings(block.grams),
                    "uses": np.bincount(block.uses),
                }
            )


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    keys = ["lang", "part", "gram"]
    totals = (
        pa.concat_tables(counts)
        .group_by(keys, use_threads=False)
        .aggregate([("uses", "sum")])
    )
    return (
        totals.select([*keys, "uses_sum"]).rename_columns([*keys, "uses"]).to_batches()
    )
