"""The jobs, each a function of (spark, base_dir, ...) returning a DataFrame, and their reference SQL."""
