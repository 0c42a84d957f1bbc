"""Prepare a text corpus for training: one job of successive stages over ``documents``.

Each stage works on all rows that the one before it kept.  ``run`` writes every
stage's result below the session's shared work folder and reads it back for the
next, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuelens.llm.content_sort import distinct_texts
from queuelens.llm.ngram_join import one_per_group
from queuelens.llm.sequence_packing import default_tokenizer_file, pack_documents
from queuelens.llm.source_mixing import mixed_texts
from queuelens.llm.staging import staged, table
from queuelens.llm.toxicity import learn_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity network, trained on the folder's labels, does not reject."""
    return without_toxic(docs, learn_toxicity(docs, table(spark, folder, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return distinct_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts that the mix takes, repeats included, with sources at their target weights."""
    return mixed_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of the mix lies in the training sequences."""
    return pack_documents(docs, default_tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's ``documents`` table; the result is the packed mix."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
