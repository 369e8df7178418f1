"""Queries that derive features from review comments and embedding vectors.

``encoder`` defaults to ``HashingEncoder`` (feature hashing). Pass an ``OnnxEncoder`` to use a pretrained model.
Comments over the encoder's 512-token limit are averaged over windows, or truncated if ``whole_text`` is False.
"""

from pyspark.sql import DataFrame, SparkSession

from latecast.operators.joins import Lookup, build_master_items
from latecast.sources.schemas import ITEM_KEY
from latecast.sources.scratch import materialize
from latecast.sources.shop import Shop
from latecast.text.embedding import COMMENT_COLUMN, EmbeddedTexts
from latecast.text.encoders import HashingEncoder, TextEncoder
from latecast.text.svd import TruncatedSvd, is_valid_vector, expand_components


def comment_embeddings(
    spark: SparkSession,
    folder: str,
    encoder: TextEncoder | None = None,
    whole_text: bool = True,
) -> DataFrame:
    """Return one embedding per review, treating null comments as empty strings."""
    reviews = Shop.from_folder(spark, folder)["order_reviews"]
    embedded_texts = EmbeddedTexts.of(
        reviews, COMMENT_COLUMN, encoder or HashingEncoder(), whole_text=whole_text
    )
    return embedded_texts.with_embedding(reviews).select(
        "src_seq", "order_id", "encoder", "embedding"
    )


def truncated_svd(spark: SparkSession, folder: str, width: int = 64) -> DataFrame:
    """Project each valid vector in the ``embeddings`` table onto the top 50 uncentred SVD components."""
    valid_embeddings = Shop.from_folder(spark, folder)["embeddings"].filter(
        is_valid_vector("embedding", width)
    )
    svd = TruncatedSvd.fit(valid_embeddings, "embedding", width)
    return expand_components(
        valid_embeddings.select("vec_id", svd.project("embedding").alias("reduced")),
        "reduced",
    )


def review_text_features(
    spark: SparkSession,
    folder: str,
    encoder: TextEncoder | None = None,
    whole_text: bool = True,
) -> DataFrame:
    """Return each item with a comment flag and 50 SVD components of its order's last review comment."""
    items = materialize(
        build_master_items(Shop.from_folder(spark, folder), Lookup.REVIEW).select(
            *ITEM_KEY, COMMENT_COLUMN
        )
    )
    embedded_texts = EmbeddedTexts.of(
        items, COMMENT_COLUMN, encoder or HashingEncoder(), whole_text=whole_text
    )
    return embedded_texts.with_components(items).drop(COMMENT_COLUMN)
