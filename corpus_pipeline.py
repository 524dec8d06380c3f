"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input schema, including any extra columns. Empty input produces empty output,
and texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from waypost.llm import boilerplate, jaccard, language, mixing, packing
from waypost.llm.queries import EOS_TOKEN_ID, PACKING_TOKENIZER, read_corpus_table
from waypost.llm.tokenising import Vocabulary
from waypost.scratch import write_and_reread
from waypost.session import get_session
from waypost.workspace import make_temp_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that match no known language.

    Null texts and texts without letters are dropped. A null ``lang`` is allowed unless every ``lang`` is null.
    """
    return language.keep_identified(docs, language.train_language_model(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, recompute ``n_chars``, and drop documents that become blank.

    Documents with no lines removed pass through unchanged, including null and empty ones.
    """
    return boilerplate.clean_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and deduplicate identical rows.

    Each null or blank text forms its own group.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources weighted by the square root of their size, downsampling those that exceed their share.

    Every source gets its own weight, regardless of size. Documents with a null source count as one source.
    """
    return mixing.mix_sources(docs, mixing.compute_temperature_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences, treating null texts as empty. Return the pieces with token ids."""
    return packing.pack_documents(
        docs, Vocabulary.read(PACKING_TOKENIZER), EOS_TOKEN_ID
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    staging_dir = make_temp_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
