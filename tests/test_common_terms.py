"""Test that common terms are weighted without a shuffle, regardless of vocabulary size."""

from basketloom.operators.corpus import Corpus
from basketloom.plans.limits import BROADCAST_ROWS
from basketloom.plans.skew import KeyCounts
from tests.brute_force import frame, collect_sorted_tuples


def test_only_rare_term_rows_use_shuffle_join(spark, monkeypatch, tiny_limits):
    spark.conf.set(BROADCAST_ROWS.setting, 10)
    texts = [(doc_id, f"import os print word{doc_id}") for doc_id in range(40)]
    corpus = Corpus.of(frame(spark, texts, "doc INT, text STRING"))
    shuffled_row_counts = []
    original_attach = KeyCounts.attach

    def spy_attach(key_counts, df):
        shuffled_row_counts.append(df.count())
        return original_attach(key_counts, df)

    monkeypatch.setattr(KeyCounts, "attach", spy_attach)
    weights_df, _ = corpus.raw_weights(use_idf=True, with_terms=False)
    assert collect_sorted_tuples(weights_df, "df") == [(1,)] * 40 + [(40,)] * 120
    assert shuffled_row_counts == [40]
