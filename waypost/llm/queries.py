"""Named queries that run the corpus operators on the ``documents``, ``labels`` and ``embeddings`` tables.

Each query is a function of ``(spark, data_dir)``. Where the result can be expressed in SQL, a constant named
after the query holds the equivalent DuckDB SQL, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.llm import (
    boilerplate,
    jaccard,
    language,
    mixing,
    packing,
    personal_data,
    token_counts,
    toxicity,
)
from waypost.llm.embedding_dedup import find_near_duplicate_vectors
from waypost.llm.graph_search import search_with_min_recall
from waypost.llm.neighbour_graph import build_neighbour_graph
from waypost.llm.tokenising import Vocabulary
from waypost.sources.tables import get_table_path
from waypost.workspace import make_temp_path

PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.7
QUERY_SAMPLE_INTERVAL = 100


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data per document: span counts for each core kind, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    core_kinds = [recogniser.kind for recogniser in personal_data.CORE_RECOGNISERS]
    return personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained without the holdout split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from every text."""
    cleaned = boilerplate.remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS n, doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT n, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM docs),
keyed AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines),
shared AS (SELECT content FROM keyed WHERE content != '' GROUP BY content HAVING count(DISTINCT [source]) >= 10),
cleaned AS (
    SELECT n, count(*) AS n_lines, count(shared.content) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (shared.content IS NULL), '') AS text
    FROM keyed LEFT JOIN shared ON keyed.content = shared.content GROUP BY n
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM docs LEFT JOIN cleaned USING (n)
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    components = jaccard.find_near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT row_number() OVER () AS n, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT n,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS s
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY n) AS size FROM shingles),
links AS (
    SELECT a.n, b.n AS other FROM sized a JOIN sized b USING (s)
    GROUP BY a.n, b.n, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (SELECT n, doc_id FROM worded UNION SELECT other, doc_id FROM reached JOIN links USING (n))
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.n = worded.n) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.n = worded.n) AS component_id
FROM worded
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by searching a graph of all embeddings."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_with_min_recall(
        build_neighbour_graph(vectors),
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document with a model trained without the holdout split.

    The labels supply the positive examples and the class prior. No document is used as a labelled negative.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    model = toxicity.train_toxicity_model(
        docs.filter(~is_held_out()), labels.filter("toxic = 1"), prior
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        docs, Vocabulary.read(PACKING_TOKENIZER), EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster, matching within a label at a cosine similarity of 0.98 or more."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that weights sources by the square root of their size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.schedule_sources(docs, mixing.compute_temperature_weights(docs))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over 512 tokens. Each run starts a new cache."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        docs, Vocabulary.read(COUNTING_TOKENIZER), make_temp_path(spark, "token-counts")
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
