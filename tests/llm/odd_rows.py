"""Small document tables with the cases every text operator must stand."""

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size int, removed string, score string, id int"


def documents(spark: SparkSession, texts: dict[int, str | None], source: str | None = "a") -> DataFrame:
    """Documents with further columns named like those that operators add."""
    rows = [(i, t, None, source, None, 5, "x", "y", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS)


ODD = {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "Ünï \U0001f600 \x00 word", 6: "a " * 20_000, 7: "one", 8: "x" * 50_000}
