"""Query plan helpers that bound task size: checkpointing, salted joins, tiling and ranking."""
