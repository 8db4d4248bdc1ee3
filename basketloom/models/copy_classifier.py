"""Copy detection classifier for file pairs, trained on grader labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.text import code_shapes, terms
from basketloom.operators.corpus import Corpus, Tokenizer
from basketloom.operators.cosine import pair_scores, stored_weights
from basketloom.plans.parallel import run_concurrently
from basketloom.plans.scratch import store

_REGULARIZATION = 0.01


def copy_features(requests: DataFrame, corpus: Corpus) -> DataFrame:
    """Add ``features`` to the requests whose ``path_a`` and ``path_b`` are both in the corpus.

    The features are the cosine similarities of the files' terms and of their code shapes; the
    latter is robust to identifier renaming. Both are symmetric, so pair order doesn't matter.
    """
    pairs = corpus.text_pairs(
        requests.select("request_id", "path_a", "path_b").toDF(
            "request_id", "doc_a", "doc_b"
        )
    )

    def compute_similarity(tokenize: Tokenizer, output_col: str) -> DataFrame:
        scores = pair_scores(pairs, stored_weights(corpus.split_by(tokenize)))
        return scores.select("request_id", F.col("score").alias(output_col))

    term_scores, shape_scores = run_concurrently(
        requests.sparkSession,
        lambda: compute_similarity(terms, "wording"),
        lambda: compute_similarity(code_shapes, "shape"),
    )
    scored = requests.join(term_scores, "request_id").join(shape_scores, "request_id")
    return store(
        scored.select(*requests.columns, F.array("wording", "shape").alias("features"))
    )


def copy_probabilities(training_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Fit a logistic regression on the ``copied`` labels and add ``probability`` to ``new_pairs``.

    If the training data has fewer than two classes, no model is fitted and every probability is 0.5.
    """
    labelled = training_pairs.dropna(subset="copied").select(
        array_to_vector("features").alias("features"),
        F.col("copied").cast("double").alias("label"),
    )
    if labelled.select("label").distinct().count() < 2:
        return new_pairs.withColumn("probability", F.lit(0.5))
    model = LogisticRegression(regParam=_REGULARIZATION).fit(labelled)
    logit_terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return new_pairs.withColumn(
        "probability", 1 / (1 + F.exp(-sum(logit_terms, F.lit(model.intercept))))
    )
