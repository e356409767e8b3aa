"""Jobs and reports, each a function ``(spark, root) -> DataFrame``.

``root`` is the folder of landed Parquet tables (``ips_ecole.parquet``...).
"""
