"""TF-IDF cosine similarity queries for text documents and code submissions.

Folder-scoped queries compute term weights within each folder, which downweights vocabulary
common to the assignment. The other queries compute weights over the whole archive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.sides import symmetrize_pairs
from basketloom.functions.text import code_shapes
from basketloom.jobs.comparison import (
    FolderMatchTable,
    TermIndex,
    compare_files,
    find_folder_matches,
)
from basketloom.operators import cosine
from basketloom.operators.baskets import Baskets
from basketloom.operators.corpus import Corpus
from basketloom.operators.originality import count_borrowed_lines
from basketloom.operators.pairs import (
    frequent_pairs,
    join_pair_occurrences,
    orient_pairs_by_support,
)
from basketloom.operators.passages import find_common_passages, remove_common_lines
from basketloom.operators.score_matrix import ScoreMatrix
from basketloom.operators.tile_scores import RANK_DECIMALS
from basketloom.plans.parallel import run_concurrently
from basketloom.plans.ranking import top_per_group
from basketloom.plans.scratch import scratch_path, store
from basketloom.plans.skew import KeyCounts, count_keys
from basketloom.queries.inputs import SIMILAR, submission_files
from basketloom.sources.submissions import ANY_EXTENSION, PYTHON_EXTENSION, to_documents
from basketloom.sources.tables import read_table

_DOC_TO_PATH_COLUMNS = {"doc_a": "path_a", "doc_b": "path_b"}


def text_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the similarity of the two strings in each row, independently of all other rows."""
    return cosine.score_text_pairs(read_table(spark, data_dir, "text_pairs"), "pair_id")


def folder_similarity_job(
    spark: SparkSession, data_dir: str, extension: str = PYTHON_EXTENSION
) -> DataFrame:
    """Score every pair of files submitted to the same folder (Python files by default)."""
    return compare_files(submission_files(spark, data_dir), extension)


def nearest_files(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return each Python file's ``top_n`` nearest neighbours within its folder."""
    neighbours = ScoreMatrix.of(
        Corpus.of(_read_python_documents(spark, data_dir), ["folder"])
    ).nearest(top_n)
    return neighbours.select(
        F.col("doc_a").alias("file_path"),
        "rank_no",
        F.col("doc_b").alias("neighbour_path"),
        "score",
    )


def folder_score_outliers(
    spark: SparkSession, data_dir: str, min_z_score: float = 3.0
) -> DataFrame:
    """Return unusually similar file pairs, using z-scores to adjust for each folder's baseline."""
    matrix = ScoreMatrix.of(
        Corpus.of(_read_python_documents(spark, data_dir), ["folder"])
    )
    outliers = matrix.outliers(min_z_score).withColumnsRenamed(
        _DOC_TO_PATH_COLUMNS | {"mean": "folder_mean"}
    )
    return outliers.select(
        "folder", "path_a", "path_b", "score", "folder_mean", "z_score"
    )


def similarity_without_starter_code(
    spark: SparkSession,
    data_dir: str,
    threshold: float = SIMILAR,
    min_doc_freq: int = 4,
) -> DataFrame:
    """Return similar file pairs after removing lines shared by most files in their folder."""
    filtered_docs = remove_common_lines(
        _read_python_documents(spark, data_dir), ["folder"], min_doc_freq
    )
    return find_folder_matches(store(filtered_docs), threshold)


def repeat_match_owners(
    spark: SparkSession, data_dir: str, threshold: float = SIMILAR, min_folders: int = 2
) -> DataFrame:
    """Return owner pairs whose files match each other in at least ``min_folders`` folders.

    Candidates are limited to owners who both have some match in enough of the same folders.
    This avoids a pair explosion when many owners submit the same file to a single folder.
    """
    documents = to_documents(
        submission_files(spark, data_dir),
        PYTHON_EXTENSION,
        F.col("owner_id").alias("item"),
    )
    corpus = Corpus.of(documents, ["folder"])
    matches = store(
        symmetrize_pairs(cosine.similar_texts(corpus, threshold)).unionByName(
            corpus.repeated_texts()
        )
    )
    matched_texts = matches.select(F.col("text_no_a").alias("text_no")).distinct()
    matched_submissions = store(
        corpus.per_document(matched_texts)
        .select("folder", "item", "text_no")
        .dropna()
        .distinct()
    )
    candidate_pairs = frequent_pairs(
        Baskets.from_rows(matched_submissions.drop("text_no")), min_folders
    )
    owner_columns = ["item_a", "item_b"]
    return (
        join_pair_occurrences(
            orient_pairs_by_support(candidate_pairs), matched_submissions, "folder"
        )
        .join(matches, ["text_no_a", "text_no_b"])
        .groupBy(
            F.least(*owner_columns).alias("owner_a"),
            F.greatest(*owner_columns).alias("owner_b"),
        )
        .agg(
            F.count_distinct("folder").cast("int").alias("folders"),
            F.max("score").alias("top_score"),
        )
        .where(F.col("folders") >= min_folders)
    )


def file_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Python file's L2-normalized TF-IDF vector, as used for archive-wide scoring."""
    corpus = Corpus.of(_read_python_documents(spark, data_dir))
    return corpus.per_document(corpus.weights()).select(
        F.col("doc").alias("file_path"), "term", "occurrences", "df", "weight"
    )


def archive_similar_files(
    spark: SparkSession, data_dir: str, threshold: float = SIMILAR
) -> DataFrame:
    """Return all Python file pairs scoring at least ``threshold``, within or across folders."""
    pairs = cosine.similar_documents(
        Corpus.of(_read_python_documents(spark, data_dir)), threshold
    )
    same_folder = (F.col("folder_a") == F.col("folder_b")).alias("same_folder")
    return pairs.withColumnsRenamed(_DOC_TO_PATH_COLUMNS).select(
        "path_a", "path_b", "score", same_folder
    )


def approx_similar_files(
    spark: SparkSession, data_dir: str, threshold: float = SIMILAR, seed: int = 0
) -> DataFrame:
    """Approximate ``archive_similar_files`` with fixed-size signatures; may miss a few pairs."""
    corpus = Corpus.of(_read_python_documents(spark, data_dir))
    pairs = cosine.probably_similar_documents(corpus, threshold, seed=seed)
    return pairs.withColumnsRenamed(_DOC_TO_PATH_COLUMNS).select(
        "path_a", "path_b", "score"
    )


def renamed_copies(
    spark: SparkSession, data_dir: str, threshold: float = SIMILAR
) -> DataFrame:
    """Find structurally similar Python files that term-based comparison misses due to renaming.

    ``shape_score`` is the cosine similarity ignoring identifiers, strings, comments and whitespace,
    and must meet the threshold. ``term_score`` is the standard score and must fall below it.
    """
    corpus = Corpus.of(_read_python_documents(spark, data_dir))
    structural_matches = cosine.similar_texts(corpus.split_by(code_shapes), threshold)
    weights = cosine.stored_weights(corpus, structural_matches)
    scored_pairs = cosine.pair_scores(
        structural_matches.withColumnRenamed("score", "shape_score"), weights
    )
    return (
        corpus.document_pairs(
            scored_pairs.where(F.col("score") < threshold), with_copies=False
        )
        .select("doc_a", "doc_b", "shape_score", "score")
        .toDF("path_a", "path_b", "shape_score", "term_score")
    )


def document_similar_pairs(
    spark: SparkSession, data_dir: str, threshold: float = SIMILAR
) -> DataFrame:
    """Return all pairs of prose documents scoring at least ``threshold``."""
    documents = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").alias("doc"), "text"
    )
    return cosine.similar_documents(Corpus.of(documents), threshold).select(
        "doc_a", "doc_b", "score"
    )


def copy_rings(
    spark: SparkSession, data_dir: str, threshold: float = SIMILAR
) -> DataFrame:
    """Group similar files into connected components and identify the earliest file in each."""
    corpus = Corpus.of(
        to_documents(submission_files(spark, data_dir), PYTHON_EXTENSION, "modified_at")
    )
    members = store(cosine.similarity_groups(corpus, threshold))
    components = members.groupBy("component").agg(
        F.min("doc").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.min(F.struct("modified_at", "doc")).getField("doc").alias("earliest_path"),
    )
    return (
        KeyCounts.of(components, ["component"], "ring_size")
        .attach(members)
        .select(
            F.col("doc").alias("file_path"), "ring_id", "ring_size", "earliest_path"
        )
    )


def requested_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each file pair requested by a grader; the score is null if either file is unknown."""
    scores = cosine.pair_scores(*_load_request_pairs_and_weights(spark, data_dir))
    scored_requests = _read_comparison_requests(spark, data_dir).join(
        scores, "request_id", "left"
    )
    return scored_requests.select("request_id", "score", "shared_terms")


def match_evidence_terms(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` shared terms that contribute most to each requested pair's score."""
    contributions = cosine.shared_terms(
        *_load_request_pairs_and_weights(spark, data_dir, "term")
    ).select(
        "request_id",
        F.col("term_a").alias("term"),
        (F.col("weight_a") * F.col("weight_b")).alias("contribution"),
    )
    order_by = [F.round("contribution", RANK_DECIMALS).desc(), "term"]
    top_terms = top_per_group(contributions, ["request_id"], order_by, top_n)
    return top_terms.select("request_id", "rank_no", "term", "contribution")


def shared_passages(
    spark: SparkSession, data_dir: str, min_lines: int = 5
) -> DataFrame:
    """Find runs of consecutive matching lines for each requested pair of distinct files."""
    requests = _read_comparison_requests(spark, data_dir).where(
        F.col("doc_a") != F.col("doc_b")
    )
    pair_counts = count_keys(requests, ["doc_a", "doc_b"])
    passages = find_common_passages(
        pair_counts.frame, _read_all_documents(spark, data_dir), min_lines
    )
    return pair_counts.join(requests, passages).select(
        "request_id", "line_a", "line_b", "line_count"
    )


def file_originality_job(
    spark: SparkSession, data_dir: str, passage_lines: int = 5, min_doc_freq: int = 4
) -> DataFrame:
    """Report each Python file's line overlap with other owners' earlier files, and its top source.

    Sources can come from anywhere in the archive. Starter code is removed first: lines that
    appear in most of a folder's files and in at least ``min_doc_freq`` of them.
    """
    metadata_columns = F.col("owner_id").alias("owner"), F.col("modified_at").alias(
        "written_at"
    )
    documents = to_documents(
        submission_files(spark, data_dir), PYTHON_EXTENSION, *metadata_columns
    )
    filtered_docs = remove_common_lines(documents, ["folder"], min_doc_freq)
    return count_borrowed_lines(filtered_docs, passage_lines).select(
        F.col("doc").alias("file_path"),
        "line_count",
        "borrowed_lines",
        F.zeroifnull(F.try_divide("borrowed_lines", "line_count")).alias(
            "borrowed_share"
        ),
        "sources",
        "top_source",
    )


def term_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive's term index, apply the change log, and return the updated index."""
    index = TermIndex(spark, scratch_path(spark))
    index.build(submission_files(spark, data_dir))
    index.apply(read_table(spark, data_dir, "submission_changes"))
    return index.read()


def folder_match_refresh(
    spark: SparkSession, data_dir: str, threshold: float = SIMILAR
) -> DataFrame:
    """Build the folder match table, apply the change log, and return old and new match scores."""
    files = submission_files(spark, data_dir)
    table = FolderMatchTable(spark, scratch_path(spark), threshold)
    table.build(files)
    old_matches = table.read().select(
        "path_a", "path_b", F.col("score").alias("old_score")
    )
    table.apply(files, read_table(spark, data_dir, "submission_changes"))
    new_matches = table.read().select(
        "path_a", "path_b", F.col("score").alias("new_score")
    )
    return old_matches.join(new_matches, ["path_a", "path_b"], "full")


def _read_python_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_documents(submission_files(spark, data_dir), PYTHON_EXTENSION)


def _read_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_documents(submission_files(spark, data_dir), ANY_EXTENSION).drop("folder")


def _read_comparison_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comparison_requests").select(
        "request_id", F.col("path_a").alias("doc_a"), F.col("path_b").alias("doc_b")
    )


def _load_request_pairs_and_weights(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> list[DataFrame]:
    """Return text pairs for requests where both files exist, and archive-wide term weights."""
    corpus = Corpus.of(_read_all_documents(spark, data_dir))
    return run_concurrently(
        spark,
        lambda: corpus.text_pairs(_read_comparison_requests(spark, data_dir)),
        lambda: store(
            corpus.weights().select("text_no", "term_no", "weight", *extra_columns)
        ),
    )
