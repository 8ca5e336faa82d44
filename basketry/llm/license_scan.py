"""Find licence notices in texts by an exact set-similarity join, with DataFrame functions only.

A notice stands where a window of successive words holds enough of a
template's words, and those that name the licence.  Line breaks do not count,
so notices may be wrapped.  Words are ordered by how many documents hold them,
rarest first.  A matching window must then hold a word of the template's
prefix, its first ``m - least + 1`` words, so only the windows around those
are compared, and only in texts that hold enough of the template at all.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import saved

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Common licence notices.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "Licensed under the Apache License Version 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("gpl-3", "This work is licensed under the GNU General Public License version 3"),
    ("bsd", "Redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License version 2.0"),
]
#: Words that name a licence; a match must hold those of its template.
NAMES = ("apache", "cc", "gnu", "mit", "mozilla", "nc")
#: Share of a template's words that a window must hold.
CONTAINED = 0.85
#: Words of a window for each word of the template, so that others may stand between.
ROOM = 2


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _starts(words: Column, phrase: str) -> Column:
    """Every place where the words of a phrase stand one after the other."""
    parts = phrase.split()
    places = F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: F.get(words, i) == parts[0])
    return F.filter(places, lambda i: F.slice(words, i + 1, len(parts)) == F.array(*map(F.lit, parts)))


def license_labels(docs: DataFrame) -> DataFrame:
    """Scan every whole text of ``doc_id, text`` for licence notices.

    Returns per row ``doc_id, n_words``; ``n_base, first_word, last_word,
    base_labels`` for phrases that name a licence; ``labels`` with those of
    matching templates too; and ``score``, 1 for a phrase, else the best
    share of a template found.  A null text counts as empty.  Rows that repeat
    a ``doc_id`` share their template labels; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    templates = spark.createDataFrame(list(enumerate(TEMPLATES)), "template int, notice struct<label string, text string>")
    templates = templates.select("template", "notice.label", words_of(F.col("notice.text")).alias("notice"))
    templates = templates.select("template", "label", F.array_distinct("notice").alias("wanted"), (ROOM * F.size("notice")).alias("width"))
    templates = templates.withColumn("least", F.ceil(CONTAINED * F.size("wanted")).cast("int"))
    notices = templates.collect()
    vocabulary = sorted({word for r in notices for word in r["wanted"]})
    listed = lambda items: F.array(*map(F.lit, items))
    known = listed(vocabulary)
    possible = reduce(or_, (F.size(F.array_intersect("held", listed(r["wanted"]))) >= r["least"] for r in notices))

    words = F.col("words")
    named = F.array_contains(words, "license") | F.array_contains(words, "nc")
    starts = {phrase: F.when(named, _starts(words, phrase)).otherwise(F.array().cast("array<int>")) for phrase in PHRASES}
    counted = texts.select("doc_id", words_of(F.col("text")).alias("words")).select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.array_intersect(words, known).alias("held"),
        F.array(*(F.struct(F.lit(label).alias("label"), starts[phrase].alias("starts")) for phrase, label in PHRASES.items())).alias("found"),
        "words",
    )
    counted = counted.withColumn("words", F.when(possible, words))  # only few texts hold enough for a template
    counted = saved(counted, "license_words")

    # Rarest first, by documents; ties by the word itself.
    holders = {r["word"]: r["count"] for r in counted.select(F.explode("held").alias("word")).groupBy("word").count().collect()}
    ranked = sorted(vocabulary, key=lambda w: (holders.get(w, 0), w))
    order = F.array(*map(F.lit, ranked))
    templates = templates.withColumn("wanted", F.array_intersect(order, "wanted"))
    index = templates.select("*", F.posexplode("wanted").alias("place", "word")).where("place <= size(wanted) - least")
    rare = sorted(r["word"] for r in index.select("word").distinct().collect())
    reach = max(r["width"] for r in notices)

    places = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.element_at(words, i).isin(rare))
    first = lambda i: F.greatest(i - reach + 1, F.lit(1))
    around = lambda i: F.struct(
        F.element_at(words, i).alias("word"), (i - first(i) + 1).alias("at"), F.slice(words, first(i), i - first(i) + reach).alias("near")
    )
    spots = counted.where(words.isNotNull() & (F.size(words) > 0)).select("doc_id", F.explode(F.transform(places, around)).alias("spot"))
    named = F.array_intersect("wanted", listed(NAMES))
    held = lambda start: F.array_intersect(F.slice("near", start, F.col("width")), F.col("wanted"))
    shared = lambda start: F.when(F.size(F.array_except(named, held(start))) == 0, F.size(held(start))).otherwise(0)
    starts_near = F.sequence(F.greatest(F.col("at") - F.col("width") + 1, F.lit(1)), F.col("at"))
    matches = (
        spots.select("doc_id", "spot.*")
        .join(F.broadcast(index), "word")  # a row per place of a word of a template's prefix
        .where(F.size(F.array_intersect("near", "wanted")) >= F.col("least"))
        .withColumn("shared", F.array_max(F.transform(starts_near, shared)))
        .where(F.col("shared") >= F.col("least"))
        .groupBy("doc_id")
        .agg(F.collect_set("label").alias("more"), F.max(F.col("shared") / F.size("wanted")).alias("share"))
    )
    every = F.flatten(F.col("found.starts"))
    base = F.array_sort(F.array_distinct(F.transform(F.filter("found", lambda x: F.size(x["starts"]) > 0), lambda x: x["label"])))
    return counted.join(matches, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.size(every).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"),
        F.array_max(every).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size(every) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
