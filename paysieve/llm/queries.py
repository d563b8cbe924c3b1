"""Queries that apply each corpus operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns
from paysieve.llm import corpus
from paysieve.llm.bpe import round_trip
from paysieve.llm.columns import with_struct_fields
from paysieve.llm.hamming_search import nearest_codes, sign_code
from paysieve.llm.html_text import extract_main_text
from paysieve.llm.licenses import scan_licenses
from paysieve.llm.mixing import mix_sources
from paysieve.llm.quality_rules import learn_rules
from paysieve.llm.sharding import assign_shards, shard_of
from paysieve.llm.simhash import find_near_duplicate_groups
from paysieve.llm.text_statistics import text_statistics
from paysieve.sources.parquet import read_table
from paysieve.sources.scratch import materialize

# Phrases whose exact matches are reported separately.
BASE_PHRASES = ["under the mit license", "apache license version 2", "cc by nc"]
SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
NEIGHBORS = 10
QUERY_ID_STEP = 100


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    tokenized_df = round_trip(
        corpus.read_documents(spark, data_dir), corpus.load_tokenizer()
    )
    digests = alias_columns(
        ids_sha256=F.sha2("packed_ids", 256), decoded_sha256=F.sha2("decoded", 256)
    )
    return tokenized_df.select("doc_id", "n_tokens", *digests)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    docs = corpus.read_documents(spark, data_dir)
    groups = find_near_duplicate_groups(
        docs, corpus.SHINGLE_WORDS, corpus.MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from labelled data and return each document's statistics and verdict."""
    docs = corpus.read_documents(spark, data_dir)
    statistics = F.col("statistics")
    stats_df = materialize(
        docs.select("doc_id", *alias_columns(statistics=text_statistics("text")))
    )
    rules = learn_rules(
        stats_df.join(corpus.read_labels(spark, data_dir), "doc_id"), statistics
    )
    output_stats = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return with_struct_fields(stats_df, rules.verdict(statistics)).select(
        "doc_id",
        *[f"statistics.{name}" for name in output_stats],
        "base_failed",
        "kept",
        "reason",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and the passage with the highest attention weight."""
    classifier = corpus.train_corpus_classifier(spark, data_dir)
    predicted = (F.col("score") >= corpus.MIN_QUALITY_SCORE).cast("int")
    return classifier.score(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        *alias_columns(
            held_out=corpus.is_held_out(), score="score", predicted=predicted
        ),
        *["n_passages", "top_passage", "top_attention"],
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices. ``score`` is the best match's edit similarity."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    notices = F.col("notices")
    base_notices = F.filter(
        notices, lambda x: (x["edits"] == 0) & x["phrase"].isin(BASE_PHRASES)
    )
    similarities = F.transform(
        notices, lambda x: 1 - x["edits"] / F.length(x["phrase"])
    )
    summary_cols = alias_columns(
        n_base=F.size(base_notices).cast("long"),
        first_word=F.array_min(base_notices["first_word"]),
        last_word=F.array_max(base_notices["first_word"]),
        base_labels=format_labels(base_notices),
        labels=format_labels(notices),
        score=F.coalesce(F.array_max(similarities), F.lit(0.0)),
    )
    scanned_df = scan_licenses(corpus.read_documents(spark, data_dir))
    return scanned_df.select("doc_id", "n_words", *summary_cols, "notices")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard after one more shard is added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES
    records = corpus.read_documents(spark, data_dir).select(
        "doc_id",
        *alias_columns(size=size, text_crc32=F.crc32(content), law=F.lit("key")),
    )
    shard_after_resize = shard_of(F.col("doc_id"), SHARDS + 1)
    return assign_shards(records, SHARDS).withColumn("grown_shard", shard_after_resize)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 100th embedding by sign-bit Hamming distance."""
    embeddings = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    encoded_df = embeddings.select(
        "vec_id", *alias_columns(code=sign_code(F.col("embedding")))
    )
    return nearest_codes(
        encoded_df, encoded_df.filter(F.col("vec_id") % QUERY_ID_STEP == 0), NEIGHBORS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix, with one row for each time a document is sampled."""
    mixed_df = mix_sources(corpus.read_documents(spark, data_dir), corpus.MIX_CONFIG)
    return mixed_df.select(
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "block",
        "position",
        "weight",
        "exponent",
    )
