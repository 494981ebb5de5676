"""Language identification: predict the language whose ``ppm`` model compresses a text best."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.errors import check
from halfstar.llm import arrays, ppm
from halfstar.llm.frames import kernel_column, unused_column_name, flatten_struct
from halfstar.llm.texts import Texts
from halfstar.plans.joins import union_all
from halfstar.plans.scratch import materialize, scratch_scope

UNDETERMINED = "und"
PASSAGE_BYTES = 1024

_LEVEL_SCHEMA = ", ".join(
    f"{name} ARRAY<{'DOUBLE' if name.startswith('log_') else 'BIGINT'}>"
    for name in ppm.TreeLevel._fields
)
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE"


@dataclass(frozen=True)
class LanguageModel:
    """One static PPM context tree per language, trained on text with A-Z lowercased."""

    order: int
    trees: dict[str, list[ppm.TreeLevel]]

    @classmethod
    def fit(
        cls, labelled: DataFrame, order: int = 4, sample_bytes: int = 8 << 20
    ) -> Self:
        """Train on the ``text`` and ``lang`` columns, skipping rows where either is missing.

        Training uses at most ``sample_bytes``, split equally among the languages. The sample is
        made of distinct passages selected by hash from anywhere in the texts, so duplicates count
        once. The model has at most ``order + 1`` n-grams per sampled byte, which bounds the size of
        the broadcast.
        """
        if not 0 <= order <= ppm.MAX_ORDER:
            raise ValueError(f"order must be between 0 and {ppm.MAX_ORDER}")

        def fit_tree(passages: pa.Table) -> pa.Table:
            texts = Texts.of(passages["passage"].combine_chunks()).lower()
            columns = {
                name: [
                    arr.view(np.int64) if arr.dtype == np.uint64 else arr
                    for arr in values
                ]
                for name, values in zip(
                    ppm.TreeLevel._fields, zip(*ppm.build_context_tree(texts, order))
                )
            }
            lang = pa.repeat(passages["lang"][0], order + 1)
            return pa.table({"lang": lang, "depth": np.arange(order + 1), **columns})

        with scratch_scope():
            samples = _sample(labelled, sample_bytes).groupBy("lang")
            levels = samples.applyInArrow(
                fit_tree, f"lang STRING, depth BIGINT, {_LEVEL_SCHEMA}"
            ).toArrow()
        trees: dict[str, list[ppm.TreeLevel]] = {}
        for row in levels.sort_by(
            [("lang", "ascending"), ("depth", "ascending")]
        ).to_batches(1):
            fields = (row[name].flatten().to_numpy() for name in ppm.TreeLevel._fields)
            contexts, ngrams, *weights = fields
            level = ppm.TreeLevel(
                contexts.view(np.uint64), ngrams.view(np.uint64), *weights
            )
            trees.setdefault(row["lang"][0].as_py(), []).append(level)
        return cls(order, trees)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte``, based only on each full ``text``.

        ``score`` is the posterior probability of the predicted language under a uniform prior. Ties
        are broken by language name. A text that is null or has no letters gets ``und``, score 0 and
        null ``bits_per_byte``, as does every text if the model has no languages. No shuffle occurs.
        """
        prediction_col = unused_column_name(docs, "language")
        return flatten_struct(
            self._with_prediction(docs, prediction_col), prediction_col
        )

    def accepted(
        self, docs: DataFrame, min_score: float = 0.65, max_bits_per_byte: float = 8.0
    ) -> DataFrame:
        """Keep the rows whose prediction meets both ``min_score`` and ``max_bits_per_byte``."""
        prediction_col = unused_column_name(docs, "language")
        pred = F.col(prediction_col)
        is_accepted = (pred["score"] >= min_score) & (
            pred["bits_per_byte"] <= max_bits_per_byte
        )
        return (
            self._with_prediction(docs, prediction_col)
            .filter(is_accepted)
            .drop(prediction_col)
        )

    def _with_prediction(self, docs: DataFrame, output_col: str) -> DataFrame:
        tree_tuples = {
            lang: [tuple(level) for level in tree] for lang, tree in self.trees.items()
        }
        broadcast_trees = docs.sparkSession.sparkContext.broadcast(tree_tuples)
        classify = partial(_classify, trees=broadcast_trees, order=self.order)
        text_with_letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
        prediction = kernel_column(classify, _PREDICTION_SCHEMA, text=text_with_letters)
        # The generator is an optimizer barrier, so a downstream filter cannot re-evaluate the UDF.
        return docs.withColumn(output_col, F.explode_outer(F.array(prediction)))


def _sample(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample each language's quota of distinct ``passage`` values, lowest hashes first."""
    texts = labelled.select("lang", F.col("text").cast("binary").alias("text"))
    texts = texts.filter("lang IS NOT NULL AND length(text) > 0")
    n_passages = F.ceil(F.length("text") / PASSAGE_BYTES)
    max_passages = sample_bytes // PASSAGE_BYTES
    lang_totals = texts.groupBy("lang").agg(F.sum(n_passages)).take(max_passages + 1)
    check(
        len(lang_totals) <= max_passages,
        f"{sample_bytes} bytes are too few for so many languages",
    )
    quota = max_passages // max(len(lang_totals), 1)

    # Oversample to twice the quota before the shuffle. Duplicates or sampling variance can still
    # leave a language short, so resample it at a higher rate until it has its quota or all of its
    # passages.
    rates, completed = {lang: 2 * quota / n for lang, n in lang_totals}, []
    while rates or not completed:
        sampled = materialize(_draw(texts, rates))
        counts = dict(sampled.groupBy("lang").count().collect())
        rates = {
            lang: rate * 2 * quota / counts.get(lang, 1)
            for lang, rate in rates.items()
            if rate < 1 and counts.get(lang, 0) < quota
        }
        completed.append(sampled.filter(~F.col("lang").isin(list(rates))))
    row_num = F.row_number().over(
        Window.partitionBy("lang").orderBy(_passage_hash_fraction(), "passage")
    )
    return (
        union_all(completed)
        .withColumn("place", row_num)
        .filter(F.col("place") <= quota)
    )


def _draw(texts: DataFrame, rates: dict[str, float]) -> DataFrame:
    """Sample distinct passages by hash for each language in ``rates``, at that language's rate."""
    rate_map = F.create_map(*(F.lit(x) for pair in rates.items() for x in pair))
    rate = rate_map.cast("MAP<STRING, DOUBLE>")[F.col("lang")]
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(PASSAGE_BYTES))
    chunks = F.transform(
        starts, lambda start: F.substring("text", start, PASSAGE_BYTES)
    )
    passages = texts.filter(rate.isNotNull()).select(
        "lang", F.explode(chunks).alias("passage")
    )
    return passages.filter(_passage_hash_fraction() <= rate).distinct()


def _passage_hash_fraction() -> Column:
    """Hash ``passage`` to a number from 0 to 1, so that duplicates get the same value."""
    return F.xxhash64("passage") / 2.0**64 + 0.5


def _classify(
    batches: Iterator[pa.RecordBatch], trees: Broadcast, order: int
) -> Iterator[tuple]:
    models = [
        [ppm.TreeLevel(*level) for level in tree] for tree in trees.value.values()
    ]
    labels = pa.array([*trees.value, UNDETERMINED])
    for batch in arrays.slice_by_text_bytes(batches):
        texts = Texts.of(batch["text"]).lower()
        label_indices = np.full(len(batch), len(models))
        scores = np.zeros(len(batch))
        bits_per_byte = np.full(len(batch), np.nan)
        non_empty = np.flatnonzero(texts.sizes)
        if models and len(non_empty):
            bits = _compute_code_lengths(models, texts, order)[:, non_empty]
            min_bits = bits.min(axis=0)
            label_indices[non_empty] = bits.argmin(axis=0)
            scores[non_empty] = 1 / np.exp2(min_bits - bits).sum(axis=0)
            bits_per_byte[non_empty] = min_bits / texts.sizes[non_empty]
        yield labels.take(label_indices), scores, pa.array(
            bits_per_byte, from_pandas=True
        )


def _compute_code_lengths(
    models: list[list[ppm.TreeLevel]], texts: Texts, order: int
) -> np.ndarray:
    """Return each text's code length in bits per model, looking up each distinct n-gram once."""
    bits = np.zeros((len(models), len(texts.sizes)))
    for start, chunk in texts.stretches(arrays.STRETCH_BYTES, order):
        encoded = pa.array(ppm.extract_ngrams(chunk, order)).dictionary_encode()
        ngrams, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        ngram_indices = inverse[encoded.indices.to_numpy()]
        non_empty = np.flatnonzero(chunk.sizes)
        for total, tree in zip(bits, models):
            costs = ppm.compute_code_lengths(tree, ngrams)[ngram_indices]
            # The overlapping bytes are only context here; the previous chunk already counted them.
            costs[: order if start else 0] = 0
            total[non_empty] += np.add.reduceat(costs, chunk.offsets[non_empty])
    return bits
