"""Names and labels found by the keywords they contain.

A containment test between two tables would pair every row with every other.
Here each name is taken apart into its substrings of the keywords' lengths, so
keywords are found by an equi-join on text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourweave.functions.text import strip_whitespace, trim_unicode


def names_with_keyword(names: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct pairs (name, keyword) where ``name`` contains ``keyword``, all white space removed from both.

    ``names`` has the column name, ``keywords`` the column keyword.  A null or
    blank keyword is in no name.  The lengths of the keywords are the only
    thing that reaches the driver.
    """
    keywords = keywords.select("keyword", strip_whitespace(F.col("keyword")).alias("part")).where("part <> ''").distinct()
    lengths = [r.n for r in keywords.select(F.length("part").alias("n")).distinct().collect()]
    text = strip_whitespace(F.col("name"))
    names = names.where("name is not null").select("name").distinct().select("name", text.alias("text"))
    parts = names.select("name", "text", F.explode(F.lit(lengths).cast("array<int>")).alias("n")).where(F.length("text") >= F.col("n"))
    starts = F.sequence(F.lit(1), F.length("text") - F.col("n") + 1)
    substrings = F.array_distinct(F.transform(starts, lambda at: F.substring(F.col("text"), at, F.col("n"))))
    return parts.select("name", F.explode(substrings).alias("part")).join(keywords, "part").select("name", "keyword").distinct()


def resolve_labels(labels: DataFrame, source: str, wanted: dict[str, list[str]]) -> dict[str, str]:
    """The label that stands for each meaning: ``wanted`` lists its keywords, the best first.

    ``labels`` has the column label; labels are trimmed.  Of several with the
    same keyword the first by code point counts.  A meaning without any label
    is an error that names the source and the labels it has.
    """
    label = trim_unicode(F.col("label"))
    first = [
        F.min(F.when(F.contains(label, F.lit(word)), label)).alias(f"{meaning}{i}")
        for meaning, words in wanted.items() for i, word in enumerate(words)
    ]
    row = labels.agg(*first).first()
    found = {meaning: next((row[f"{meaning}{i}"] for i in range(len(words)) if row[f"{meaning}{i}"]), None) for meaning, words in wanted.items()}
    if lacking := [meaning for meaning, label in found.items() if label is None]:
        known = [r.label for r in labels.select(label.alias("label")).distinct().orderBy("label").limit(50).collect()]
        raise ValueError(f"{source} has no label for {', '.join(lacking)}; its labels are {known}")
    return found


def is_label(column: str, label: str) -> Column:
    return trim_unicode(F.col(column)) == label
