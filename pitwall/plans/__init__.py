"""Jobs. Each public job takes ``(spark, base_dir)``, reads the landed tables it needs from
``base_dir`` and returns a DataFrame; the ``*_frame`` functions take DataFrames instead."""
