"""The operators of this package over the stored tables, each over the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import decontaminate, html_text, language, licenses, line_rules, lm_score, mixing, near_duplicates, packing, pii, quality, resampling, spelling
from eventmart.sources.tables import table_path
from eventmart.sources.workspace import cut_lineage


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    return pii.personal_data_report(_table(spark, sf_dir, "documents"))


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings from labels(doc_id, quality, toxic): 0 toxic, 1 poor, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document, its probability of being good, and whether it is kept."""
    docs = _table(spark, sf_dir, "documents")
    model = quality.fit_on_ratings(docs, graded_labels(_table(spark, sf_dir, "labels")))
    return quality.rate_documents(docs.select("doc_id", "text"), model).drop("text")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licenses.license_report(_table(spark, sf_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the place."""
    return decontaminate.find_benchmark_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def target_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much every document resembles those labelled as good and not toxic."""
    good = _table(spark, sf_dir, "labels").where("quality = 1 and toxic = 0")
    return lm_score.score_by_cross_entropy(_table(spark, sf_dir, "documents"), good)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and the verdict of the quality rules."""
    return line_rules.apply_quality_rules(_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token sequences, with a checksum of the ids of each piece.

    tokenizer_dir defaults to the variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.with_checksums(packing.pack_documents(_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken")))


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page."""
    return html_text.extract_main_text(_table(spark, sf_dir, "pages"))


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those that name one."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"))


def importance_draw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark, and its rank if it is drawn."""
    scored = resampling.score_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return scored.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources have the weights 5, 2 and 1 in turn.

    The mix has half as many words again as the documents, and no document more than twice.
    """
    docs = mixing.sized(_table(spark, sf_dir, "documents").select("doc_id", "text", "source"))
    targets = cut_lineage(mixing.shared_targets(docs.groupBy("source").agg(F.sum("size").alias("size")), "source", weights=(5, 2, 1), share=1.5))
    copies = mixing.copies_for_targets(docs, {"source": targets})
    known = targets.select(F.col("source").alias("name"), F.col("size").alias("source_size"), "target")
    return copies.join(known, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def word_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of the documents with the frequent word that they are a variant of; one word in 31 loses a letter first."""
    return spelling.spelling_variants(spelling.vocabulary(_table(spark, sf_dir, "documents"), drop_every=31))
