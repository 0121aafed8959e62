"""Queries that apply the operators to the tables in a data directory. Each takes a SparkSession and that directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from riskmart.llm.chat_format import events_from_turns, format_chats
from riskmart.llm.exact_dedup import find_exact_duplicates
from riskmart.llm.jaccard_join import find_near_duplicate_groups
from riskmart.llm.language_id import identify_languages, train_language_model
from riskmart.llm.line_dedup import remove_repeated_runs
from riskmart.llm.neighbours import nearest_neighbours
from riskmart.llm.packing import pack, build_padded_batches
from riskmart.llm.piece_model import PieceModel
from riskmart.llm.sentence_pieces import encode_pieces
from riskmart.llm.tables import read_table, train_on_labels
from riskmart.llm.token_counts import WordPieceCounter, count_tokens
from riskmart.llm.toxicity import score_toxicity


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest, with the largest id and the size of its exact-duplicate group."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant messages."""
    return format_chats(events_from_turns(read_table(spark, data_dir, "conversations")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, returning each cleaned text and its removed runs."""
    return remove_repeated_runs(_read_texts(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 inner-product neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the smallest id in its connected component.

    Two documents are connected if their Jaccard similarity is at least 75%.
    """
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using greedy WordPiece tokenisation."""
    return count_tokens(
        _read_texts(spark, data_dir), WordPieceCounter.from_file()
    ).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. 20% of documents are held out of training so accuracy can be measured."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences and assign each a bucket, batch and slot."""
    return pack(token_counts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's low-quality and toxicity probabilities, and whether it is classified as toxic."""
    return score_toxicity(
        _read_texts(spark, data_dir), train_on_labels(spark, data_dir)
    ).drop("text")


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    encoded = encode_pieces(
        _read_texts(spark, data_dir), PieceModel.from_file(), verify=True
    )
    return encoded.selectExpr(
        "doc_id", "piece_ids", "array_size(piece_ids) AS n_pieces", "round_trip"
    )


def encoded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents as padded batches of SentencePiece ids."""
    return build_padded_batches(
        encode_pieces(_read_texts(spark, data_dir), PieceModel.from_file())
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
