"""Corpus preparation pipeline: chain the ``latecast.llm`` operators to turn raw documents into token ids for training.

Each stage takes a session, the output of the previous stage, and the directory of the auxiliary tables (``labels``
and ``benchmark``). All stages but the last preserve the input columns. Every stage accepts an empty DataFrame, and
none drops a row because it contains a null or an empty text.
"""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.llm.boilerplate import strip_boilerplate
from latecast.llm.decontamination import drop_contaminated
from latecast.llm.documents import checkpoint_to_parquet
from latecast.llm.near_duplicates import build_shingle_join
from latecast.llm.piece_vocabulary import Vocabulary
from latecast.llm.pieces import encode_pieces
from latecast.llm.queries import read_corpus_table, train_toxicity_model
from latecast.llm.toxicity import drop_toxic
from latecast.session import build_session
from latecast.sources.tables import is_write_complete, read_table, write_table

log = logging.getLogger("latecast.corpus_pipeline")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring 0.7 or more under a model trained on their labels. Duplicate rows get the same result."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines from the texts and recompute ``n_chars``. No rows are dropped."""
    return strip_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row, with the lowest id, per group of exact and near duplicates."""
    return build_shingle_join().keep_one_per_group(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled ``piece_ids`` and a ``lossless`` flag. A null text yields null ids."""
    return encode_pieces(docs, Vocabulary.load()).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but write each stage's output to ``work_dir`` under the stage's name and log its row count.

    Stages whose output is complete are skipped, so an interrupted job resumes from its unfinished stage. Use a new
    directory for new input.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{work_dir}/{name}"
        is_complete = is_write_complete(spark, path)
        docs = (
            read_table(spark, path)
            if is_complete
            else write_table(stage(spark, docs, sf_dir), path)
        )
        log.info(
            "Stage %s %s %d documents",
            name,
            "had kept" if is_complete else "kept",
            docs.count(),
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its output."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="where to write the token ids")
    parser.add_argument(
        "--stages",
        metavar="FOLDER",
        help="keep each stage's result here, and resume from there",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark, tables_dir = build_session(), args.tables
    tokens_df = (
        run_resumable(spark, tables_dir, args.stages)
        if args.stages
        else run(spark, tables_dir)
    )
    write_table(tokens_df, args.output)


if __name__ == "__main__":
    main()
