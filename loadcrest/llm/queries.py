"""Jobs that run each operator on a full dataset table with production settings.

Jobs with large outputs, such as token ids, return checksums instead so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcrest.llm.columnar_search import exact_top_k
from loadcrest.llm.hard_negatives import mine_hard_negatives
from loadcrest.llm.languages import identify_languages, train_language_model
from loadcrest.llm.licenses import scan_licenses
from loadcrest.llm.near_duplicates import cluster_near_duplicates
from loadcrest.llm.packing import pack_documents
from loadcrest.llm.periodic_runs import collapse_runs
from loadcrest.llm.pieces import encode_pieces
from loadcrest.llm.quality import evaluate_quality, build_language_references
from loadcrest.llm.sharding import assign_shards
from loadcrest.llm.token_store import read_token_documents, write_token_store
from loadcrest.llm.tokenizing import get_tokenizer_path
from loadcrest.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from loadcrest.llm.vantage_trees import build_vantage_index, search_vantage_index
from loadcrest.runtime.shared import new_shared_path
from loadcrest.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# DuckDB equivalent of ``exact_neighbours``.
EXACT_NEIGHBOURS_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id != c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def stored_token_digests(
    spark: SparkSession, dataset: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a compressed token store, read them back, and return their offsets and checksums."""
    path = output or new_shared_path(spark, "tokens")
    write_token_store(
        read_table(spark, dataset, "documents"),
        path,
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    return read_token_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, dataset: str) -> DataFrame:
    """Shuffle documents into eight shards of equal row count and return each document's position, size and checksum."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(
        read_table(spark, dataset, "documents").select("doc_id", "text"), shards=8
    ).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_notices(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the license notices found in all documents, with coverage and span."""
    return scan_licenses(read_table(spark, dataset, "documents"))


def approximate_neighbours(spark: SparkSession, dataset: str) -> DataFrame:
    """Search vantage-point trees for the approximate top 20 inner-product neighbours of every 20th embedding."""
    embeddings = read_table(spark, dataset, "embeddings")
    return search_vantage_index(
        build_vantage_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position, checksum and ``ids``."""
    pieces = pack_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), end_id=2, capacity=4096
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
        "ids",
    )


def packed_piece_digests(spark: SparkSession, dataset: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    return training_pieces(read_table(spark, dataset, "documents")).drop("ids")


def near_duplicate_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, dataset, "documents"))


def document_languages(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, dataset, "documents").withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 = 2")
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family")


def exact_neighbours(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 5 inner-product neighbours of every 50th embedding, with components quantized to 1/256 steps."""
    embeddings = read_table(spark, dataset, "embeddings")
    return exact_top_k(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5, scale=256)


def train_dataset_toxicity_model(spark: SparkSession, dataset: str) -> ToxicityModel:
    """Train a classifier chain on the dataset's labels: junk (quality 0), then toxic."""
    labels = read_table(spark, dataset, "labels").selectExpr(
        "doc_id", "quality = 0 AS junk", "toxic"
    )
    return train_toxicity_model(
        read_table(spark, dataset, "documents"), labels, ("junk", "toxic")
    )


def document_toxicity(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's toxicity prediction with its toxic and junk probabilities."""
    scored = score_toxicity(
        read_table(spark, dataset, "documents"),
        train_dataset_toxicity_model(spark, dataset),
    )
    return scored.select("doc_id", "is_toxic", "toxic_score", "junk_score")


def sentencepiece_digests(spark: SparkSession, dataset: str) -> DataFrame:
    """Encode and decode all documents and return checksums of their token ids and decoded text."""
    encoded = encode_pieces(
        read_table(spark, dataset, "documents"),
        get_tokenizer_path(PIECE_MODEL),
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_quality(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's counts, its distances from its language's reference, and whether it passes the filter."""
    docs = read_table(spark, dataset, "documents")
    return evaluate_quality(docs, build_language_references(docs))


def collapsed_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's periodic runs and its text with the repetitions removed."""
    return collapse_runs(read_table(spark, dataset, "documents"))


def training_triplets(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the 5 nearest same-label neighbours of every 100th embedding, each with up to 10 hard negatives."""
    return mine_hard_negatives(
        read_table(spark, dataset, "embeddings"), F.expr("vec_id % 100 = 0")
    )
