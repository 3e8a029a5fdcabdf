"""Training corpus pipeline: language identification, deduplication, decontamination, PII redaction and packing.

Each stage takes the session, the previous stage's output, and the directory of input tables. All but the last
preserve their input columns, including any extra ones. Empty input produces empty output.

The first stage drops null and empty texts, and the second drops duplicates, keeping the smallest id. Later stages
pass such rows through. Texts are never truncated, and nulls in other columns never cause a row to be dropped.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from nightyield.llm.decontamination import drop_contaminated
from nightyield.llm.frames import materialise
from nightyield.llm.language import LanguageModel, has_letter, is_held_out
from nightyield.llm.packing import PACKING_TOKENIZER, chunk_documents, pack_chunks
from nightyield.llm.pii import redact_pii
from nightyield.llm.simhash import drop_near_duplicates
from nightyield.llm.tokenizing import resolve_tokenizer_path
from nightyield.session import tune_session

log = logging.getLogger(__name__)

MIN_LANGUAGE_SCORE = 0.65


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Keep documents whose language ``model`` identifies confidently. By default, fit a model on their own labels.

    With neither a model nor labels, language filtering is skipped and only texts without letters are dropped.
    """
    tune_session(spark)
    if model is None and "lang" in docs.columns:
        model = LanguageModel.fit(docs.filter(~is_held_out()))
    if model and model.languages:
        return model.keep_identified(docs, MIN_LANGUAGE_SCORE)
    log.warning(
        "No document is labelled with a language, so none is rejected for its language"
    )
    return docs.filter(has_letter("text"))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document from each group of SimHash near-duplicates."""
    tune_session(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    tune_session(spark)
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders, and update ``n_chars`` if the column exists."""
    tune_session(spark)
    length_cols = (
        {"n_chars": coalesce(length("text").cast("long"), "n_chars")}
        if "n_chars" in docs.columns
        else {}
    )
    return redact_pii(docs).withColumns(length_cols)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Chunk the documents and assign the chunks to training sequences."""
    tune_session(spark)
    chunks = chunk_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir))
    return docs
