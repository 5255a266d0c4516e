"""Named jobs. Each takes ``(spark, root)``, where ``root`` is the folder of
input tables, and returns a DataFrame; some also write tables under the
session's shared folder (``spark.checkpoint.dir``) and return them read back."""
