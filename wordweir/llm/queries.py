"""Jobs that run each operator on ``(spark, data_dir)`` and return hashes of large outputs."""

from pyspark.sql import DataFrame, SparkSession

from wordweir.frames import repartition_small_input, with_columns
from wordweir.functions.sql import Sql
from wordweir.llm import byte_bpe
from wordweir.llm.embeddings import group_similar_vectors
from wordweir.llm.exact_duplicates import DigestIndex
from wordweir.llm.language_model import score_documents
from wordweir.llm.license_templates import KEY_PHRASES
from wordweir.llm.licenses import scan_licenses
from wordweir.llm.near_duplicates import MinHash
from wordweir.llm.packing import pack_documents
from wordweir.llm.pii import PiiTagger
from wordweir.llm.pii_examples import create_examples_df
from wordweir.llm.pii_rules import RULE_KINDS
from wordweir.llm.quality import QualityModel
from wordweir.llm.substrings import remove_repeated_passages
from wordweir.llm.tokenizing import get_tokenizer_path

# Hold out one seventh of the documents to evaluate how well the language model generalises.
IS_HELD_OUT = "crc32(string(doc_id)) % 7 = 2"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each chunk's position."""
    docs = read_documents(spark, data_dir)
    return pack_documents(docs, get_tokenizer_path("word_bpe_49k.json")).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    ranks_path = get_tokenizer_path("byte_bpe_50k.tiktoken")
    encoded_df = byte_bpe.encode(read_documents(spark, data_dir), ranks_path)
    return byte_bpe.decode(encoded_df, ranks_path).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a hash of the rest."""
    normalized_text = (
        r"trim(regexp_replace(coalesce(text, ''), r'[ \t-\r]{2,}|[\t-\r]', ' '))"
    )
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate embeddings within each label by cosine similarity."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the rule-based matches."""

    def format_spans(spans: Sql) -> Sql:
        return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"

    tagged_df = PiiTagger.fit(create_examples_df(spark)).find(
        read_documents(spark, data_dir)
    )
    return with_columns(tagged_df, by_rule="filter(spans, x -> x.by_rule)").selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(by_rule, x -> x.kind = '{kind}'))) AS n_{kind}"
            for kind in RULE_KINDS
        ),
        f"sha2({format_spans('by_rule')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using MinHash over four-word shingles."""
    return MinHash(width=4).group(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the corpus."""
    return score_documents(read_documents(spark, data_dir), IS_HELD_OUT)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    docs = read_documents(spark, data_dir)
    return (
        QualityModel.fit(docs, read_table(spark, data_dir, "labels"))
        .assess(docs)
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
            "anomaly",
        )
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document names or quotes, and the positions of key phrases."""
    scanned_df = scan_licenses(read_documents(spark, data_dir))
    key_phrase_matches = f"filter(matches, x -> x.template < {len(KEY_PHRASES)})"
    return with_columns(scanned_df, base=key_phrase_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep in each group."""
    return DigestIndex.of(read_table(spark, data_dir, "documents")).groups()
