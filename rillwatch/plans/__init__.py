"""Named queries over a dataset directory, each a function ``(spark, data_dir) -> DataFrame``.

The ``*_sql`` modules contain DuckDB SQL reference implementations of the matching query modules,
written for clarity rather than scale. The tests compare the results of the two.
"""
