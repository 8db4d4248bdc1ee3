"""Term counts and TF-IDF weights for collections of documents."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.arrays import let, tally
from basketloom.functions.sides import symmetrize_pairs, suffix_columns
from basketloom.functions.text import digest, smooth_idf, term_counts
from basketloom.plans.limits import TILE_SIDE
from basketloom.plans.parallel import run_concurrently, repartition_small_scan
from basketloom.plans.scratch import store
from basketloom.plans.sieve import split_by_bloom_filter
from basketloom.plans.skew import (
    KeyCounts,
    join_pair_attributes,
    count_pair_keys,
    tiled_join,
)

Tokenizer = Callable[[Column], Column]


@dataclass(frozen=True)
class Corpus:
    """Documents deduplicated by text, so each text is stored, weighted and compared only once.

    ``texts`` has each distinct ``text`` of a scope with its ``text_no`` and number of ``copies``.
    ``documents`` has all other input columns and the ``text_no``. Each scope, such as a folder,
    is an independent collection. Duplicates count as separate documents in all statistics.
    """

    texts: KeyCounts
    documents: DataFrame
    scope: list[str]
    count_terms: Callable[[Column], Column] = term_counts

    @classmethod
    def of(cls, documents: DataFrame, scope: Sequence[str] = ()) -> Self:
        """Build a corpus from rows with a unique ``doc``, a ``text`` and non-null scope columns."""
        keys = [*scope, "digest"]
        hashed_docs = documents.withColumn("digest", digest("text"))
        distinct_texts = (
            hashed_docs.groupBy(*keys)
            .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
            .withColumn("text_no", F.monotonically_increasing_id())
        )
        texts, metadata = run_concurrently(
            documents.sparkSession,
            lambda: KeyCounts.of(
                distinct_texts, keys, "copies", bytes=F.sum(F.octet_length("text"))
            ),
            lambda: store(hashed_docs.drop("text")),
        )
        indexed_docs = texts.join(metadata, texts.frame.select(*keys, "text_no")).drop(
            "digest"
        )
        return cls(texts.keyed_by("text_no"), indexed_docs, list(scope))

    def split_by(self, tokenize: Tokenizer) -> Self:
        """Return a copy of the corpus that uses the given tokenizer."""
        return self.counted_by(lambda text: tally(tokenize(text)))

    def counted_by(self, count_terms: Callable[[Column], Column]) -> Self:
        """Return a copy that uses ``count_terms`` to map a text to its ``(term, occurrences)``."""
        return replace(self, count_terms=count_terms)

    @cached_property
    def scope_sizes(self) -> KeyCounts:
        """The ``size`` of each scope in documents; ``cells`` is the sum of the squared sizes."""
        sizes = self.texts.frame.groupBy(*self.scope).agg(F.sum("copies").alias("size"))
        return KeyCounts.of(sizes, self.scope, "size", cells=F.sum(F.col("size") ** 2))

    def weights(
        self,
        use_idf: bool = True,
        with_terms: bool = True,
        required_texts: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per text and ``term``, with weights L2-normalized per text.

        Besides ``occurrences``, ``df`` and ``weight`` there are columns for joins: ``term_no``
        identifies the term within its scope, ``holders`` counts the distinct texts containing it,
        ``rest`` is the norm of the text's vector excluding all rarer terms, and ``squares`` is
        the full squared norm before normalization.

        If ``with_terms`` is false, terms are hashed up front, so only numeric IDs are stored,
        counted and joined, and ``term`` is omitted. If ``required_texts`` is given, texts whose
        ``text_no`` isn't in it may be filtered out; they still count in all statistics.
        """
        frequency_window = Window.partitionBy("text_no").orderBy(
            F.desc("holders"), "term_no"
        )
        cumulative_window = frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        term_cols = ["term", "term_no"] if with_terms else ["term_no"]
        raw_weights, _ = self.raw_weights(use_idf, with_terms, required_texts)
        return raw_weights.withColumns(
            {
                "squares": F.sum(F.col("raw") * F.col("raw")).over(full_window),
                "rest": F.sum(F.col("raw") * F.col("raw")).over(cumulative_window),
            }
        ).select(
            *("text_no", *term_cols, "occurrences", "df", "holders", "squares"),
            (F.col("raw") / F.sqrt("squares")).alias("weight"),
            F.sqrt(F.col("rest") / F.col("squares")).alias("rest"),
        )

    def vectors(self) -> DataFrame:
        """Return ``terms``, a unit vector of ``(term_no, weight)``, for each text that has terms.

        This is cheaper than ``weights`` because it doesn't sort the terms by frequency.
        """
        entries = F.sort_array(F.collect_list(F.struct("term_no", "raw"))).alias(
            "entries"
        )
        raw_values = F.col("entries.raw")
        l2_norm = F.sqrt(
            F.aggregate(raw_values, F.lit(0.0), lambda acc, value: acc + value * value)
        )
        weights = let(
            l2_norm, lambda norm: F.transform(raw_values, lambda value: value / norm)
        )
        terms = F.arrays_zip(
            F.col("entries.term_no").alias("term_no"), weights.alias("weight")
        )
        raw_weights, _ = self.raw_weights(use_idf=True, with_terms=False)
        return (
            raw_weights.groupBy("text_no")
            .agg(entries)
            .select("text_no", terms.alias("terms"))
        )

    def per_document(self, text_rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join rows keyed by ``text_no`` to every document with that text."""
        return self.texts.join(self.documents, text_rows, how)

    def text_pairs(self, document_pairs: DataFrame) -> DataFrame:
        """Map ``doc_a`` and ``doc_b`` to text IDs and materialize, dropping unmatched pairs."""
        text_ids = self.documents.select("doc", "text_no")
        indexed_pairs = join_pair_attributes(
            document_pairs, count_pair_keys(document_pairs, "doc"), text_ids
        )
        return store(indexed_pairs.drop("doc_a", "doc_b"))

    def repeated_texts(self) -> DataFrame:
        """Return a self-pair with ``score`` 1 for each duplicated text that has terms."""
        duplicates = self.texts.frame.where(F.col("copies") > 1)
        return duplicates.where(
            F.array_size(self.count_terms(F.col("text"))) > 0
        ).select(
            F.col("text_no").alias("text_no_a"),
            F.col("text_no").alias("text_no_b"),
            F.lit(1.0).alias("score"),
        )

    def document_pairs(
        self,
        text_pairs: DataFrame,
        filter_col: str | None = None,
        with_copies: bool = True,
    ) -> DataFrame:
        """Expand scored pairs of distinct texts into document pairs, adding duplicates by default.

        Each pair appears once, with both documents' columns suffixed and ``doc_a < doc_b``. If
        ``filter_col`` names a boolean column, it must be true for at least one document in each
        pair, and that document comes first.
        """
        directed_pairs = symmetrize_pairs(text_pairs)
        if with_copies:
            directed_pairs = directed_pairs.unionByName(self.repeated_texts())
        left_docs = self.documents
        condition = F.col("doc_a") < F.col("doc_b")
        if filter_col:
            left_docs = left_docs.where(filter_col)
            condition = condition | ~F.col(f"{filter_col}_b")

        left = self.texts.renamed(text_no="text_no_a").join(
            suffix_columns(left_docs, "a"), directed_pairs
        )
        right = suffix_columns(self.documents, "b")
        if self.texts.largest > TILE_SIDE.of(right):
            return tiled_join(store(left), right, ["text_no_b"], condition)
        return left.join(right, "text_no_b").where(condition)

    def raw_weights(
        self, use_idf: bool, with_terms: bool, required_texts: DataFrame | None = None
    ) -> tuple[DataFrame, int]:
        """Return unnormalized ``raw`` weights per text and term, and the unfiltered row count."""
        exploded_terms = F.inline(self.count_terms(F.col("text")))
        counts = repartition_small_scan(self.texts.frame).select(
            "text_no", *self.scope, "copies", exploded_terms
        )
        term_no = F.xxhash64(*self.scope, "term")
        if not with_terms:
            counts = counts.withColumn("term", term_no)
            term_no = F.col("term")
        counts = store(counts)
        vocabulary = self._vocabulary(counts, use_idf)
        if required_texts is not None:
            counts, _ = split_by_bloom_filter(counts, required_texts, ["text_no"])
        new_columns = {"term_no": term_no, "raw": F.col("occurrences") * F.col("idf")}
        join_vocabulary = (
            vocabulary.attach
            if with_terms or self.scope
            else vocabulary.attach_in_place
        )
        return join_vocabulary(counts).withColumns(new_columns), vocabulary.row_count

    def _vocabulary(self, counts: DataFrame, use_idf: bool) -> KeyCounts:
        keys = [*self.scope, "term"]
        vocabulary = counts.groupBy(*keys).agg(
            F.count("*").alias("holders"), F.sum("copies").alias("df")
        )
        num_documents = F.lit(self.texts.row_count)
        if self.scope and use_idf:
            vocabulary = self.scope_sizes.attach(vocabulary)
            num_documents = F.col("size")
        idf = smooth_idf(num_documents, F.col("df")) if use_idf else F.lit(1.0)
        term_stats = vocabulary.select(*keys, "holders", "df", idf.alias("idf"))
        return KeyCounts.of(term_stats, keys, "holders")
