"""A common catalogue of deliveries: nearly identical names across all plans."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from workplan_analytics.functions.text import NOT_INFORMED, delivery_name
from workplan_analytics.operators.similarity import similar_sets
from workplan_analytics.session import stored
from workplan_analytics.sources.tables import Tables


@F.pandas_udf(StringType())
def plain_letters(names: pd.Series) -> pd.Series:
    """Lower case without accents. Spark has no canonical decomposition."""
    return names.map(lambda s: "".join(c for c in unicodedata.normalize("NFD", s.lower()) if not unicodedata.category(c).startswith("M")))


def normalised_names(t: Tables) -> DataFrame:
    """``nome, palavras, entregas``: names of live deliveries in lower case,
    without accents and punctuation, with their words and number of deliveries.
    Names without words are left out. Each different spelling is normalised
    once, however many deliveries have it."""
    spellings = (t.pee.where("deleted_at IS NULL").groupBy(delivery_name().alias("nome")).agg(F.count("*").alias("entregas"))
                 .where(F.col("nome") != NOT_INFORMED))
    words = F.regexp_extract_all(plain_letters("nome"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return (spellings.select(words.alias("palavras"), "entregas").where(F.size("palavras") > 0)
            .groupBy(F.array_join("palavras", " ").alias("nome")).agg(F.sum("entregas").alias("entregas"))
            .select("nome", F.split("nome", " ").alias("palavras"), "entregas"))


def similar_delivery_names(t: Tables, similarity_pct: int = 75) -> DataFrame:
    """Pairs of different normalised names that share at least
    ``similarity_pct`` percent of the distinct words of either, with their
    similarity and numbers of deliveries.

    Names with the same set of words are one set for the search and come
    together again at the end."""
    key = F.array_sort(F.array_distinct("palavras"))
    names = stored(normalised_names(t).select("nome", "entregas", key.alias("palavras")), "delivery-names")
    sets = stored(names.groupBy("palavras").agg(F.count("*").alias("nomes")).withColumn("id", F.monotonically_increasing_id()), "name-sets")
    found = similar_sets(sets.select("id", F.col("palavras").alias("words")), similarity_pct)
    alike = sets.where("nomes > 1").select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(1).alias("common"), F.lit(1).alias("either"))
    members = names.join(sets, "palavras").select("id", F.struct("nome", "entregas").alias("m"))
    pairs = (found.union(alike).join(members.select(F.col("id").alias("a"), F.col("m").alias("x")), "a")
             .join(members.select(F.col("id").alias("b"), F.col("m").alias("y")), "b")
             .where((F.col("a") != F.col("b")) | (F.col("x.nome") < F.col("y.nome"))))
    low, high = F.least("x", "y"), F.greatest("x", "y")
    return pairs.select(low["nome"].alias("nome_a"), high["nome"].alias("nome_b"), (F.col("common") / F.col("either")).alias("semelhanca"),
                        low["entregas"].alias("entregas_a"), high["entregas"].alias("entregas_b"))
