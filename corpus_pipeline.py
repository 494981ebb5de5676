"""Pipeline that turns raw documents into packed training sequences.

Each function in ``STAGES`` takes ``(spark, docs, sf_dir)``. All but the last return unmodified rows
of ``docs``, including any extra columns, and every stage returns empty output for empty input.
``run`` chains the stages through scratch tables. ``publish`` persists each stage's output, resumes
after an interruption, and produces the sequences in training order.
"""

import warnings
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import packing
from halfstar.llm.exact_dedup import drop_exact_duplicates
from halfstar.llm.frames import workspace
from halfstar.llm.jaccard_join import JaccardJoin
from halfstar.llm.language_id import LanguageModel
from halfstar.llm.mixing import TemperatureMix, word_count
from halfstar.llm.queries import read_documents, load_word_encoder
from halfstar.plans.scratch import save_scratch
from halfstar.sources.files import fingerprint
from halfstar.sources.store import Store, Version
from halfstar.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled rows and keep confidently classified documents.

    Texts that are null or contain no letters are dropped. Classification uses only the text, so
    duplicates and rows without a label or id get no special treatment. If no row has both a label
    and a text, there is no training data: all rows are kept and a warning is issued.
    """
    model = LanguageModel.fit(docs)
    if not model.trees:
        warnings.warn(
            "no document has a language and a text, so none is filtered", stacklevel=2
        )
        return docs
    return model.accepted(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping the lowest id.

    Null text is treated as empty, null ids sort last, and identical rows are kept once.
    """
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Texts without words never match, null ids sort last, and identical rows are kept once.
    """
    return JaccardJoin().drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by temperature sampling, returning one row per document and sampled epoch.

    Null is treated as a separate source, and texts without words are never sampled. Duplicate rows
    and rows without an id are sampled like any other.
    """
    return TemperatureMix().apply(docs, word_count()).documents


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its pieces, with their token ``ids``, into 2,048-token sequences.

    Null or empty text yields one token. Each row gets its own pieces, regardless of its id. Other
    columns are dropped. Use ``packing.build_sequences`` to concatenate the pieces.
    """
    packed = packing.pack(packing.tokenize_into_pieces(docs, load_word_encoder(spark)))
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_first_copies),
    ("jaccard_join", keep_first_near_copies),
    ("temperature_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory.

    Each stage's output is written as Parquet to the shared directory and read back by the next
    stage. It is deleted once that stage has written its own output.
    """
    docs = read_documents(spark, sf_dir)
    previous = None
    for _, stage in STAGES:
        with workspace(spark):
            checkpoint = save_scratch(stage(spark, docs, sf_dir)).keep()
        if previous:
            previous.discard()
        docs, previous = checkpoint.rows, checkpoint
    return docs


def publish(data_dir: str, out: Store) -> Version:
    """Publish each stage's ``rows`` in a subdirectory named after it and return the last version.

    The final rows come from ``packing.build_ordered_sequences``: reading them in ``step`` order
    keeps the sources balanced. To support this, the mixed rows retain their position in the mix.
    Completed stages are reused as long as the input files are unchanged.
    """
    spark = out.spark

    def mix(docs: DataFrame) -> DataFrame:
        return TemperatureMix().apply(docs, word_count()).rows

    def pack(mixed: DataFrame) -> DataFrame:
        pieces = packing.tokenize_into_pieces(
            mixed, load_word_encoder(spark), keep=["progress"]
        )
        return packing.build_ordered_sequences(packing.pack(pieces), "progress")

    steps = [
        *(partial(stage, spark, sf_dir=data_dir) for _, stage in STAGES[:-2]),
        mix,
        pack,
    ]
    docs = read_documents(spark, data_dir)
    input_fingerprint = fingerprint(spark, table_path(data_dir, "documents"))
    for (name, _), step in zip(STAGES, steps, strict=True):
        version = _publish_rows(out / name, input_fingerprint, partial(step, docs))
        docs, input_fingerprint = (
            version.read("rows"),
            f"{input_fingerprint}; {name} {version.number}",
        )
    return version


def _publish_rows(store: Store, inputs: str, rows: Callable[[], DataFrame]) -> Version:
    with workspace(store.spark):
        return store.reuse_or_build(inputs, lambda draft: draft.write("rows", rows))
