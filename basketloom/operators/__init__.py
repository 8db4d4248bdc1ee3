"""Mining, similarity and graph operators. They take and return DataFrames."""
