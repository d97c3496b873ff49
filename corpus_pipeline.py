"""Filter, deduplicate and pack raw documents into training sequences.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the output of the previous stage, and the data directory.
Stage output is materialized to Parquet before the next stage reads it, so losing an executor only
requires recomputing tasks of the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import exact_dedup, jobs, language_id, packing, simhash, toxicity
from tillhouse.operators.sizing import ensure_parallelism
from tillhouse.session import build_session
from tillhouse.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity lexicon fitted on the labels in `sf_dir`. Empty texts are kept."""
    return toxicity.drop_toxic(
        ensure_parallelism(docs, "doc_id"), jobs.fit_toxicity_lexicon(spark, sf_dir)
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages tagged in the corpus."""
    return language_id.drop_rejected(docs, jobs.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest id in each connected component."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids and position in a packed sequence; see `packing.assemble_sequences`."""
    packed = packing.pack_pieces(jobs.build_checksummed_pieces(docs))
    return packed.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    paths = parser.parse_args()
    packing.assemble_sequences(run(build_session(), paths.data)).write.parquet(
        paths.output
    )
