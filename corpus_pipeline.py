"""From raw documents to training batches, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written and read again as the next stage's ``docs``, so a restart resumes at
the last finished stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from staylens.llm.lines import drop_repeated_lines
from staylens.llm.packing import pack_tokens
from staylens.llm.quality import clean_good_documents
from staylens.llm.secrets import mask_live_secrets
from staylens.llm.sentencepieces import MODEL_FILE
from staylens.llm.simhash import keep_one_of_each_group
from staylens.llm.text import read_documents
from staylens.session import checkpoint_root


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their menu, boilerplate and unfinished lines."""
    return clean_good_documents(docs)


def line_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents without lines that many of them repeat."""
    return drop_repeated_lines(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def secret_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with live credentials masked."""
    return mask_live_secrets(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document with its bucket, batch and slot; the model lies in the folder ``TOKENIZER_DIR`` names."""
    return pack_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality", quality_stage),
    ("lines", line_stage),
    ("near_duplicates", near_duplicate_stage),
    ("secrets", secret_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs, folder = read_documents(spark, sf_dir), f"{checkpoint_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
