"""From raw documents to token ids: the stages of a training corpus, each written before the next reads it.

Toxic documents go first, so that no clean one is dropped as the copy of a
toxic one. Repeated lines are cut, then one document of each group of near
copies stays, passages of benchmarks are kept out of the training text, and
what is left is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import encode_documents
from tessera.llm.contamination import remove_contaminated
from tessera.llm.near_documents import keep_one_of_each
from tessera.llm.near_lines import remove_repeated_lines
from tessera.llm.toxicity import remove_toxic
from tessera.session import join_path, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model learned from ``labels`` doesn't find toxic."""
    return remove_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one holds; those with no word left go."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("text", "n_chars")]
    cut = remove_repeated_lines(docs, carry=others)
    emptied = (F.col("n_removed") > 0) & ~F.col("kept").rlike(r"\S")
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast(dict(docs.dtypes).get("n_chars", "int"))}
    return cut.filter(~F.coalesce(emptied, F.lit(False))).select(
        *[new.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold passages of ``benchmark``."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (4 bytes each, little-endian) and the text they decode to, by document."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), carry=["doc_id"])
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is kept as Parquet below the shared work folder."""
    work = new_work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(work, f"stage{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
