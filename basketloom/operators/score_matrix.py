"""All-pairs cosine similarity queries over the documents in a scope, such as a folder.

No threshold can prune this work, so it uses block matrix multiplication. A scope is split into
blocks of a few hundred documents, and each pair of blocks is a tile that any task can multiply.
Tiles are reduced in the task that computes them, so only the pairs a query needs are shuffled.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.sides import symmetrize_pairs
from basketloom.operators.corpus import Corpus
from basketloom.operators.tile_scores import RANK_DECIMALS, score_tile
from basketloom.plans.limits import TILE_SIDE
from basketloom.plans.parallel import repartition_by_row_count
from basketloom.plans.ranking import top_per_group
from basketloom.plans.scratch import store
from basketloom.plans.skew import KeyCounts

_PAIRS_PER_TASK = 20_000_000
# A scope whose scores have a standard deviation below this has no outliers.
_MIN_STDDEV = 1e-6
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ScoreMatrix:
    """A corpus with a sparse vector of shared ``terms`` and their ``weights`` per document."""

    corpus: Corpus
    vectors: DataFrame

    @classmethod
    def of(cls, corpus: Corpus) -> Self:
        """Build the document vectors for a corpus with at least one scope column."""
        shared_terms = (
            corpus.weights()
            .where(F.col("df") > 1)
            .groupBy("text_no")
            .agg(
                F.sort_array(F.collect_list(F.struct("term_no", "weight"))).alias(
                    "entries"
                )
            )
        )
        vectors = corpus.per_document(shared_terms.hint("merge"), "left").select(
            *corpus.scope,
            "doc",
            F.col("entries.term_no").alias("terms"),
            F.col("entries.weight").alias("weights"),
        )
        return cls(corpus, vectors)

    @property
    def sizes(self) -> KeyCounts:
        """The document count per scope."""
        return self.corpus.scope_sizes

    def all_pairs(self) -> DataFrame:
        """Return the scope, ``doc_a < doc_b`` and ``score`` of every pair, including zeros."""
        return self._scores(F.lit(-1.0))

    def nearest(self, k: int) -> DataFrame:
        """Return the top ``k`` ``doc_b`` sharing a term with each ``doc_a``, ranked in ``rank_no``.

        Ties go to the lower document ID. For a heavily duplicated text, only the first ``k`` copies
        can therefore be neighbours, and one more copy serves as a representative for the rest.
        """
        if self.corpus.texts.largest <= TILE_SIDE.of(self.vectors):
            return self._nearest(k)

        documents = self.corpus.documents.select("text_no", "doc")
        first_copies = store(top_per_group(documents, ["text_no"], ["doc"], k + 1))
        pruned_matrix = replace(
            self, vectors=self.vectors.join(first_copies, "doc", "left_semi")
        )
        neighbours = store(pruned_matrix._nearest(k))
        representatives = first_copies.where(F.col("rank_no") > k).select(
            "text_no", F.col("doc").alias("doc_a")
        )
        propagated_neighbours = (
            self.corpus.per_document(representatives.join(neighbours, "doc_a"))
            .join(first_copies, "doc", "left_anti")
            .withColumn("doc_a", F.col("doc"))
        )
        return neighbours.union(propagated_neighbours.select(*neighbours.columns))

    def outliers(self, min_z_score: float) -> DataFrame:
        """Return the pairs that reach ``min_z_score``, with their ``z_score`` and scope ``mean``."""
        materialized = replace(self, vectors=store(self.vectors))
        scope_stats = store(
            materialized.all_pairs()
            .groupBy(*self.sizes.keys)
            .agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("deviation"))
            .where(F.col("deviation") >= _MIN_STDDEV)
        )
        with_stats = replace(
            self, vectors=self.sizes.join(materialized.vectors, scope_stats)
        )
        threshold = F.col("mean") + (min_z_score - _ROUNDING_TOLERANCE) * F.col(
            "deviation"
        )
        z_score = (F.col("score") - F.col("mean")) / F.col("deviation")
        return (
            with_stats._scores(threshold)
            .withColumn("z_score", z_score)
            .drop("deviation")
        )

    def _nearest(self, k: int) -> DataFrame:
        sort_order = [F.round("score", RANK_DECIMALS).desc(), "doc_b"]
        top_per_tile = self._scores(F.lit(0.0), best=k).select(
            "doc_a", "doc_b", "score"
        )
        return top_per_group(symmetrize_pairs(top_per_tile), ["doc_a"], sort_order, k)

    def _scores(self, threshold: Column, best: int | None = None) -> DataFrame:
        block_count = F.ceil(F.col("size") / TILE_SIDE.of(self.vectors))
        tile_keys = [*self.sizes.keys, "low_block", "high_block"]
        tiled_vectors = (
            self.sizes.attach(self.vectors)
            .withColumns(
                {"floor": threshold, "block": F.pmod(F.xxhash64("doc"), block_count)}
            )
            .withColumn("partner", F.explode(F.sequence(F.lit(0), block_count - 1)))
            .withColumn("low_block", F.least("block", "partner"))
            .withColumn("high_block", F.greatest("block", "partner"))
        )
        passthrough_cols = self.vectors.drop("doc", "terms", "weights").columns
        schema = self.vectors.select(
            *passthrough_cols, *(F.col("doc").alias(f"doc_{side}") for side in "ab")
        ).schema.add("score", "double")
        return (
            repartition_by_row_count(
                tiled_vectors,
                (self.sizes.measured["cells"] or 0) / 2,
                _PAIRS_PER_TASK,
                *tile_keys,
            )
            .groupBy(*tile_keys)
            .applyInArrow(lambda tile: score_tile(tile, passthrough_cols, best), schema)
        )
