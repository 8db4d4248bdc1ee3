"""Test that a resumed mining run reuses the encoded baskets from the previous run."""

from basketloom.jobs.itemset_tables import mine_into_table
from basketloom.operators.baskets import Baskets
from tests.brute_force import make_basket_df, collect_as_dict, supports


def test_resume_does_not_rebuild_baskets(spark, tmp_path, monkeypatch, any_limits):
    baskets = {f"b{i}": "abc" for i in range(3)} | {"long": "abcdefghijklmnop"}
    df = make_basket_df(spark, baskets)
    calls = []
    original_from_rows = Baskets.from_rows

    def spy_from_rows(*args):
        calls.append(args)
        return original_from_rows(*args)

    monkeypatch.setattr(Baskets, "from_rows", spy_from_rows)
    mine_into_table(df, 0, 4, str(tmp_path), up_to_size=2)
    resumed_df = mine_into_table(df, 0, 4, str(tmp_path), up_to_size=3)
    assert collect_as_dict(resumed_df) == supports(baskets.values(), 4)
    assert len(calls) == 1
