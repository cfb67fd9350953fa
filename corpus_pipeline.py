"""From raw documents to packed training sequences.

Every stage takes (spark, docs, folder), where ``docs`` has the columns of
``documents``, and works on all that the stage before it kept. ``run`` applies
the stages in order and writes each one's result to the shared checkpoint
folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.boilerplate import drop_boilerplate
from yardline.llm.language import predict_languages, train_language_model
from yardline.llm.mixing import mix_documents
from yardline.llm.packing import pack_documents
from yardline.llm.simhash import keep_one_per_group
from yardline.llm.tokens import tokenizer_folder
from yardline.sources.tables import read_table
from yardline.workspace import materialize


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or far from every known language; name missing languages."""
    model = train_language_model(docs)
    if not model.languages:
        return docs
    judged = predict_languages(docs.select(F.struct("*").alias("doc"), "text"), model).where("not language.rejected")
    language = F.coalesce("doc.lang", "language.lang_pred").alias("lang")
    return judged.select(*[language if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that stand on too many of a source's pages."""
    cleaned = drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs, shingle_words=3, radius=2)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 1024 ids, with the documents each holds in order."""
    packed = pack_documents(docs, tokenizer_folder(), keep_ids=True, spread=False)  # mixing has shuffled them
    return packed.select(
        "sequence_id", F.col("filled").alias("n_tokens"), F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"), F.flatten("pieces.ids").alias("input_ids"),
    )


STAGES = [
    ("language", known_languages),
    ("boilerplate", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed_to_weights),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
