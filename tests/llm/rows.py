"""Small document tables for the tests; all texts are made up."""

from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, row long, kept boolean"


def documents(spark: SparkSession, tmp_path, texts, repeat=False):
    """A table read from files, with extra columns that operators use inside as names."""
    rows = [(i, t, "en", "made-up", len(t or ""), 1, 2, True) for i, t in enumerate(texts)]
    path = str(tmp_path / f"documents-{abs(hash((tuple(texts), repeat)))}")
    spark.createDataFrame(rows + rows[:3] * repeat, SCHEMA).repartition(3).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


ODD = [None, "", "  \n", "a", "A  a\t", "naïve 中文 😀 text", "word " * 30_000, "x" * 20_000, "word " * 30_000, "tail\n\n  end ", None]
