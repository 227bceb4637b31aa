"""From raw documents to packed training sequences, in five stages.

    python corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage takes the session,
the previous stage's output, and that directory. All stages but the last preserve the input columns,
regardless of their names or null values, and keep ``n_chars`` up to date. Texts are never
truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from wordweir.frames import repartition_small_input
from wordweir.llm.near_duplicates import MinHash
from wordweir.llm.packing import pack_documents
from wordweir.llm.pii import PiiTagger
from wordweir.llm.pii_examples import create_examples_df
from wordweir.llm.quality import QualityModel
from wordweir.llm.queries import read_table
from wordweir.llm.substrings import remove_repeated_passages
from wordweir.llm.tokenizing import get_tokenizer_path
from wordweir.session import build_session, write_and_read


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or the random forest.

    Null and empty texts are always dropped. Filtering depends only on the text, so duplicate rows
    and rows with a null id get no special treatment.
    """
    docs = repartition_small_input(docs)
    return QualityModel.fit(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and deduplicate identical rows.

    Null texts, texts without words and rows with a null id never match as near-duplicates. They are
    kept unless another row has the same id (null-safe comparison) and the same text.
    """
    return MinHash().deduplicate(repartition_small_input(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a smaller id.

    Documents left empty by the removal are dropped; null, empty and short texts are unchanged. Rows
    with the same id are not deduplicated against each other, and null ids sort last.
    """
    nested_df = repartition_small_input(docs).select(
        "doc_id", "text", struct("*").dropFields("text").alias("rest")
    )
    deduped_df = remove_repeated_passages(nested_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _recompute_n_chars(
        deduped_df.select("text", "rest.*").to(docs.schema.toNullable())
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a type placeholder such as ``[EMAIL]``, preserving all rows and nulls."""
    return _recompute_n_chars(
        PiiTagger.fit(create_examples_df(spark)).redact(repartition_small_input(docs))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the tokens into sequences of 2,048.

    A null or empty text produces only the end-of-text token.
    """
    return pack_documents(
        repartition_small_input(docs), get_tokenizer_path("word_bpe_49k.json")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
