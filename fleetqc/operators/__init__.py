"""The analyses, each a lazy transformation of DataFrames."""
