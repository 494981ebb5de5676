"""Predefined corpus queries over a data directory. Each is a function of ``(spark, data_dir)``.

Each query runs one operator with its default settings on the full ``documents`` or ``embeddings``
table, and returns digests instead of the texts, token ids and proofs that the operator produces.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import packing
from halfstar.llm.clustering import KMeans
from halfstar.llm.embedding_dedup import EmbeddingDedup
from halfstar.llm.exact_dedup import find_exact_duplicates
from halfstar.llm.jaccard_join import JaccardJoin
from halfstar.llm.language_id import LanguageModel
from halfstar.llm.line_dedup import remove_repeated_lines
from halfstar.llm.merkle import MerkleManifest, proof_digest
from halfstar.llm.mixing import TemperatureMix, word_count
from halfstar.llm.substring_dedup import remove_repeated_passages
from halfstar.llm.suffix_dedup import remove_repeated_bytes
from halfstar.llm.tokens import Encoder
from halfstar.plans.scratch import materialize
from halfstar.sources.tables import table_path

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table (``vec_id``, ``embedding``, ``label``) from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def load_word_encoder(spark: SparkSession, tokenizer_dir: str | None = None) -> Encoder:
    """Load the word tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE
    )
    return Encoder.from_file(spark, path, by_word=True)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    model = LanguageModel.fit(docs.filter("NOT held_out").select("text", "lang"))
    return model.predict(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages and return counts and a digest per document."""
    cleaned = remove_repeated_passages(
        read_documents(spark, data_dir), keep_spacing=False
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    n_repeats = F.size("removed").cast("long").alias("n_repeats")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, n_repeats)


WORDS_WITHOUT_REPEATED_WINDOWS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) AS n FROM windows),
judged AS (
    SELECT *, max(n) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS removed
    FROM counted
),
edged AS (
    SELECT *, removed > lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256,
       count(*) FILTER (opens) AS n_repeats
FROM documents LEFT JOIN edged USING (doc_id) GROUP BY doc_id
"""


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return counts and a digest per document."""
    cleaned = remove_repeated_bytes(read_documents(spark, data_dir))
    n_spans = F.size("removed").cast("long").alias("n_spans")
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in packed sequences of 2,048 tokens."""
    return build_packing_plan(read_documents(spark, data_dir), load_word_encoder(spark))


def build_packing_plan(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with checksum ``ids_crc32``."""
    pieces = packing.tokenize_into_pieces(docs, encoder)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after normalizing whitespace, and flag the document to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir))


GROUPS_OF_EQUAL_TEXTS_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(normal) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
    FROM documents
)
WINDOW copies AS (PARTITION BY normal)
"""


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.8."""
    return JaccardJoin().components(read_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the maximal runs of lines that occurred earlier in the corpus."""
    cleaned = remove_repeated_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_removed", "kept_text", "n_runs", "longest_run"
    )


LINES_WITHOUT_LATER_RUNS_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY place) AS n
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
),
matches AS (
    SELECT a.doc_id, a.n, b.doc_id AS other, a.n - b.n AS shift,
           a.n - row_number() OVER (PARTITION BY a.doc_id, other, shift ORDER BY a.n) AS run
    FROM filled AS a JOIN filled AS b ON a.line = b.line AND (b.doc_id, b.n) < (a.doc_id, a.n)
),
reaches AS (
    SELECT doc_id, n, max(last) AS last
    FROM (SELECT *, max(n) OVER (PARTITION BY doc_id, other, shift, run) AS last FROM matches)
    GROUP BY doc_id, n
)
SELECT doc_id, count(n) AS n_lines, count(last) AS n_removed,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (last IS NULL), '') AS kept_text,
       count(DISTINCT last) AS n_runs, coalesce(max(last - n + 1), 0) AS longest_run
FROM lines LEFT JOIN filled USING (doc_id, place, line) LEFT JOIN reaches USING (doc_id, n)
GROUP BY doc_id
"""


def temperature_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents per epoch for a source mix whose entropy is halfway to the uniform mix's."""
    docs = read_documents(spark, data_dir)
    token_counts = materialize(
        docs.select("doc_id", "source", word_count().alias("n_tokens"))
    )
    mixture = TemperatureMix().apply(token_counts, F.col("n_tokens"))
    return mixture.rows.withColumn("exponent", F.lit(mixture.exponent))


def centroid_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid embedding to one of 8 clusters after 10 iterations of exact k-means."""
    embeddings = read_embeddings(spark, data_dir).select("vec_id", "embedding")
    model = KMeans().fit(embeddings)
    assigned = model.assign(embeddings).join(
        F.broadcast(model.clusters(spark)), "cluster", "left"
    )
    return assigned.select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        model.inertia(),
        "centroid_sha256",
    )


_ASSIGN_CLUSTERS_SQL = """
nearest_{n} AS MATERIALIZED (
    SELECT vector, vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM components JOIN centroids_{n} USING (place) GROUP BY vector, vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vector ORDER BY distance, cluster) = 1
)"""
_UPDATE_CENTROIDS_SQL = """
centroids_{next} AS MATERIALIZED (
    SELECT cluster, place, coalesce((s - (s % n + n) % n) // n, c)::BIGINT AS c
    FROM centroids_{n} LEFT JOIN (
        SELECT cluster, place, sum(x) AS s, count(*) AS n
        FROM components JOIN nearest_{n} USING (vector) GROUP BY cluster, place
    ) USING (cluster, place)
)"""
_LLOYD_ITERATION_SQL = f"{_ASSIGN_CLUSTERS_SQL}, {_UPDATE_CENTROIDS_SQL},"

CLUSTERS_AFTER_TEN_ROUNDS_SQL = f"""
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256('3:' || vec_id), embedding) - 1 AS vector, *
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
components AS MATERIALIZED (
    SELECT vector, vec_id, generate_subscripts(embedding, 1) AS place,
           floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM vectors
),
centroids_0 AS (SELECT vector::INT AS cluster, place, x AS c FROM components WHERE vector < 8),
{"".join(_LLOYD_ITERATION_SQL.format(n=n, next=n + 1) for n in range(10))}
{_ASSIGN_CLUSTERS_SQL.format(n=10)}
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM nearest_10 JOIN (
    SELECT cluster, sha256(string_agg(c::TEXT, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids_10 GROUP BY cluster
) USING (cluster)
"""


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label, using a cosine threshold of 0.98."""
    result = EmbeddingDedup().search(read_embeddings(spark, data_dir))
    return result.rows.withColumn(
        "measured_recall", F.lit(result.recall).cast("double")
    )


def merkle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle leaf, language subroot, corpus root and proof digest."""
    proofs = MerkleManifest.of(read_documents(spark, data_dir)).proofs()
    return proofs.withColumn("proof_sha256", proof_digest()).drop("proof")


_LEAF_DIGEST_SQL = """sha256(array_to_string([
    coalesce(strlen(field) || ':' || field, '-')
    FOR field IN [doc_id::TEXT, source, lang, n_chars::TEXT, text]
], ''))"""
# Builds binary trees over the leaves in ``{name}_feet``, then finds each leaf's root and the
# sibling hashes on its path.
_BINARY_TREES_SQL = """
{name}_nodes AS (
    SELECT tree, 0 AS level, place, digest, count(*) OVER (PARTITION BY tree) AS width
    FROM {name}_feet
    UNION ALL
    SELECT tree, level + 1, place // 2, sha256(string_agg(digest, '' ORDER BY place)),
           (width + 1) // 2
    FROM {name}_nodes WHERE width > 1 GROUP BY tree, level, place // 2, width
),
{name}_proofs AS (
    SELECT path.tree, path.place, top,
           coalesce(string_agg(sibling.digest, '' ORDER BY path.level), '') AS siblings
    FROM (
        SELECT tree, foot.place, node.digest AS top, unnest(range(node.level + 1)) AS level
        FROM {name}_feet AS foot JOIN {name}_nodes AS node USING (tree) WHERE width = 1
    ) AS path
    LEFT JOIN {name}_nodes AS sibling ON sibling.tree = path.tree AND sibling.level = path.level
        AND sibling.place = xor(path.place >> path.level, 1)
    GROUP BY ALL
)"""

LEAVES_WITH_ROOTS_AND_PROOFS_SQL = f"""
WITH RECURSIVE language_feet AS MATERIALIZED (
    SELECT doc_id, {_LEAF_DIGEST_SQL} AS digest, dense_rank() OVER (ORDER BY lang NULLS FIRST) - 1 AS tree,
           row_number() OVER (PARTITION BY lang ORDER BY doc_id NULLS FIRST, digest) - 1 AS place
    FROM documents
),
{_BINARY_TREES_SQL.format(name="language")},
corpus_feet AS (SELECT 0 AS tree, tree AS place, digest FROM language_nodes WHERE width = 1),
{_BINARY_TREES_SQL.format(name="corpus")}
SELECT doc_id, digest AS leaf, below.top AS subroot, above.top AS root,
       sha256(below.siblings || above.siblings) AS proof_sha256
FROM language_feet JOIN language_proofs AS below USING (tree, place)
JOIN corpus_proofs AS above ON above.place = below.tree
"""
