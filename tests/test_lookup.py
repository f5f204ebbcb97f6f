"""Lookups in a table within the query."""

from pyspark.sql import functions as F

from forumlake.functions.lookup import lookup_table


def test_every_word_finds_its_own_numbers(spark):
    entries = {f"wörd{i}'s \"x\"": [float(i), -0.5] for i in range(300)}
    asked = [*entries, "word1", "", None]
    df = spark.createDataFrame([(asked,)], "words array<string>")
    for known in (entries, {}):
        got = df.select(F.transform("words", lookup_table(known))).first()[0]
        assert got == [known.get(w) for w in asked]
