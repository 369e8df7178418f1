"""Predefined corpus jobs. Each applies one operator to a full table in a folder and returns per-document results.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars) and, for the jobs that need them, ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Large outputs are reported as
SHA-256 digests so that runs are cheap to compare; the underlying operators return the full texts and spans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.llm.boilerplate import drop_boilerplate, extract_host
from latecast.llm.decontamination import find_contamination
from latecast.llm.documents import text_bytes
from latecast.llm.near_duplicates import build_shingle_join
from latecast.llm.piece_vocabulary import Vocabulary
from latecast.llm.pieces import encode_pieces
from latecast.llm.pii import MAX_EXAMPLES, PiiModel, redact_personal_data
from latecast.llm.pii_candidates import PII_KINDS
from latecast.llm.pii_examples import generate_synthetic_examples
from latecast.llm.repeats import remove_repeats
from latecast.llm.secret_examples import generate_labelled_tokens
from latecast.llm.secret_scan import SecretModel, redact_secrets
from latecast.llm.sharding import assign_shards
from latecast.llm.spot_signatures import SpotSignatures
from latecast.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel, score_toxicity

NUM_SHARDS = 16


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Fit the toxicity grammar on the folder's labels, excluding the third that is held out for evaluation."""
    return ToxicityModel.fit(
        docs, read_corpus_table(spark, folder, "labels").filter(~_is_held_out())
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the rule-based matches, plus all spans to redact."""
    model = PiiModel.fit(generate_synthetic_examples(spark, MAX_EXAMPLES))
    return _build_span_report(
        redact_personal_data(read_corpus_table(spark, folder), model), PII_KINDS
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the rule-based matches, plus all spans to redact."""
    docs = read_corpus_table(spark, folder)
    return _build_span_report(
        redact_secrets(docs, SecretModel.fit(generate_labelled_tokens(docs))),
        ("assign", "access", "hex"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items it matches."""
    contamination_df = find_contamination(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, its predicted label, and whether it was held out from training."""
    docs = read_corpus_table(spark, folder)
    return score_toxicity(docs, train_toxicity_model(spark, docs, folder)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "worst_clause",
    )


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards, balanced by row count and stratified by source."""
    text = text_bytes("text")
    doc_stats_df = read_corpus_table(spark, folder).select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        "source",
    )
    return assign_shards(doc_stats_df, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates an earlier 100-byte substring, plus a digest of the remainder."""
    return remove_repeats(read_corpus_table(spark, folder)).select(
        "doc_id",
        F.length(text_bytes("text")).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, linking pairs with a five-word shingle similarity >= 0.75."""
    groups_df = build_shingle_join().groups(read_corpus_table(spark, folder))
    return groups_df.select(
        "doc_id", F.col("set_size").alias("n_shingles"), "component_id"
    )


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by main content, ignoring boilerplate, linking pairs with spot signature similarity >= 0.75."""
    groups_df = SpotSignatures().join().groups(read_corpus_table(spark, folder))
    return groups_df.select(
        "doc_id", F.col("set_size").alias("n_signatures"), "component_id"
    )


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as sampled SentencePiece ids and check that they round-trip."""
    encoded_df = encode_pieces(read_corpus_table(spark, folder), Vocabulary.load())
    return encoded_df.select(
        "doc_id", "piece_ids", F.array_size("piece_ids").alias("n_pieces"), "lossless"
    )


def boilerplate_free_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    cleaned_df = drop_boilerplate(read_corpus_table(spark, folder))
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def boilerplate_free_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Split each page into one HTML block per line and remove blocks found on more than 10% of its host's pages."""
    block_end_pattern = r"(?i)(</(?:article|aside|div|footer|h[1-6]|head|header|li|nav|p|script|style|title|ul)>)"
    pages_df = read_corpus_table(spark, folder, "pages").select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        F.regexp_replace("html", block_end_pattern, "$1\n").alias("blocks"),
    )
    return drop_boilerplate(
        pages_df, ratio=0.1, site_col="host", id_col="page_id", text_col="blocks"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _build_span_report(redacted_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return redacted_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.by_rule AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({serialize_spans('filter(spans, s -> s.by_rule)')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )
