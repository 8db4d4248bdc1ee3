"""Queries that run the corpus operators on a folder of Parquet tables and report with digests.

The input tables are ``documents`` (doc_id, text), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality) and ``pages`` (page_id, url, html).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.llm.chain_crf import ChainCrf
from basketloom.llm.decontamination import find_contamination
from basketloom.llm.html_extraction import extract_main_text
from basketloom.llm.jaccard_join import jaccard_groups
from basketloom.llm.licenses import scan_licenses
from basketloom.llm.packing import split_into_pieces, pack_pieces
from basketloom.llm.pii import BASE_RECOGNIZERS, find_personal_data
from basketloom.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from basketloom.llm.token_files import read_token_files, write_token_files
from basketloom.llm.tokens import default_tokenizer, tokenize
from basketloom.llm.warc import PAGE_ID_HEADER, read_warc, resolve_revisits, write_warc
from basketloom.plans.parallel import repartition_small_scan
from basketloom.plans.scratch import scratch_path, store
from basketloom.sources.tables import read_table


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window
    ).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (_count("hit_words") > 0).alias("contaminated"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, capacity: int = 2048
) -> DataFrame:
    """Return a plan that packs document pieces into as few training sequences as possible."""
    return packing_plan(_read_documents(spark, data_dir), capacity)


def packing_plan(
    documents: DataFrame, capacity: int, tokenizer_file: str = ""
) -> DataFrame:
    """Return the packed position of each document piece, with a checksum replacing its ids."""
    pieces = split_into_pieces(
        tokenize(documents, tokenizer_file or default_tokenizer()), capacity
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, predicted label and holdout flag."""
    scores = score_quality(
        _read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the quality model on the folder's labels, holding out a quarter for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    width: int = 3,
    threshold: Fraction = Fraction(9, 10),
) -> DataFrame:
    """Report each document's shingle count and the smallest doc_id in its near-duplicate group."""
    groups = jaccard_groups(_read_documents(spark, data_dir), width, threshold)
    return groups.select("doc_id", "n_shingles", "component_id")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licences, their strictest category and the evidence."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "category",
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
        _count("unknown_sentences").alias("n_unknown_sentences"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and report each record's full payload size and digest."""
    path = scratch_path(spark)
    write_warc(_read_pages(spark, data_dir), path)
    records = read_warc(spark, path).select(
        F.col("headers")[PAGE_ID_HEADER].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    return resolve_revisits(store(records), "page_id", *payload_columns).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_columns),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_file: str = ""
) -> DataFrame:
    """Round-trip all documents through token shards and report their offsets and checksums."""
    path = scratch_path(spark)
    tokenized = tokenize(
        _read_documents(spark, data_dir), tokenizer_file or default_tokenizer()
    )
    write_token_files(tokenized, path)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest for the base kinds."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, notices, comments and markup."""
    texts = extract_main_text(_read_pages(spark, data_dir))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "html"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _count(array: Column | str) -> Column:
    return F.size(array).cast("long")
