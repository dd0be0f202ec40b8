"""Find licence notices and full licence texts in documents.

Every text is cut into overlapping windows of six words, that is of two
five-word shingles.  A window's MinHash signature has a few bands of one hash
each, in pairs that order the hashes in opposite ways, so each shingle of a
window is the least one in some band.  Of each known wording, a number of
windows picked by their hash are filed by their bands.  A text that holds most
of the wording shares at least one of them whole, all but surely, and so meets its bands.
What share of the wording's shingles stands in that place of the text is then
counted exactly, once for each place."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logloom.llm.arrow import table
from logloom.runtime import stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BANDS = 6
#: Windows of a wording that are filed.  A text with 0.8 of a wording's shingles has at
#: least 0.6 of its windows, so it misses all 32 with a chance of 0.4**32.
FILED_WINDOWS = 32
#: Bands are looked up without a shuffle up to this many, some 10,000 long wordings.
BROADCAST_BANDS = 2_000_000

#: Wordings by which texts state their licence, with SPDX identifiers.
NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]


def _shingles(text: Column) -> Column:
    """The hashes of the runs of five words of a text, in order."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(F.array(words), lambda own: F.when(F.size(own) >= SHINGLE_WORDS, F.transform(
        F.sequence(F.lit(0), F.size(own) - SHINGLE_WORDS),
        lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(SHINGLE_WORDS)]),
    )).otherwise(F.array().cast("array<bigint>")))[0]


def _bands(shingles: Column, i: Column) -> list[Column]:
    """The bands of the window at i: the least hash of its shingles, with the
    bits of all hashes flipped in another way for each band, and in the second
    half of the bands opposite to the first."""
    masks = [random.Random(k).getrandbits(64) - (1 << 63) for k in range(BANDS // 2)]
    masks += [~m for m in masks]
    return [
        F.least(F.get(shingles, i).bitwiseXOR(F.lit(m)), F.get(shingles, i + 1).bitwiseXOR(F.lit(m))) for m in masks
    ]


def _windows(shingles: Column) -> Column:
    return F.when(F.size(shingles) > 0, F.sequence(F.lit(0), F.greatest(F.size(shingles) - 2, F.lit(0)))).otherwise(
        F.array().cast("array<int>")
    )


def _filed(known: DataFrame) -> DataFrame:
    """The bands of each wording's filed windows: value, band, notice and j, the window's place."""
    windows = known.select("notice", "own", F.explode(_windows(F.col("own"))).alias("j"))
    picked = F.xxhash64(F.get("own", F.col("j")), F.get("own", F.col("j") + 1))
    first = F.row_number().over(Window.partitionBy("notice").orderBy(picked, "j"))
    filed = windows.withColumn("rank", first).where(F.col("rank") <= FILED_WINDOWS)
    return filed.select("notice", "j", F.posexplode(F.array(*_bands(F.col("own"), F.col("j")))).alias("band", "value"))


def find_notices(
    docs: DataFrame, notices: list[tuple[str, str]] | DataFrame = NOTICES, min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """doc_id, license, containment and first_word for each row of docs
    (doc_id, text) and each licence that it states.

    notices: (licence, wording) pairs or a table of license and wording, of
    five words or more each, from one line to a full licence text; case and
    punctuation don't count.  containment is the share of the best wording's
    shingles that the text holds in one place, at least min_containment, and
    first_word the place of the first window that led to the licence.  Where
    several wordings fit one place, the closest counts, and all licences with
    equally close ones.  A text without a notice, a null one among them, gives
    no row; repeated rows of docs give their licences each.  Rows are told apart
    by their place, so docs must be a stored table."""
    spark = docs.sparkSession
    if not isinstance(notices, DataFrame):
        notices = spark.createDataFrame(notices, "license string, wording string")
    wordings = notices.select("license", _shingles(F.col("wording")).alias("own")).distinct()
    known = stored(wordings.select(F.xxhash64("license", "own").alias("notice"), "*", F.array_distinct("own").alias("wanted")), "notices")
    if not known.where(F.size("own") == 0).isEmpty():
        raise ValueError("a notice needs five words")
    filed = stored(_filed(known), "notice_bands")
    lookup = F.broadcast(filed) if filed.count() <= BROADCAST_BANDS else filed

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    hashed = numbered.select("row", _shingles(F.col("text")).alias("own"))
    bands = F.transform(_windows(F.col("own")), lambda i: F.struct(i.alias("i"), F.array(*_bands(F.col("own"), i)).alias("bands")))
    windows = hashed.select("row", F.inline(bands)).select("row", "i", F.posexplode("bands").alias("band", "value"))
    # The place in the text where the wording would begin, in steps of half its length.
    half = F.greatest(F.floor(F.size("wanted") / 2), F.lit(1))
    met = windows.join(lookup, ["value", "band"]).select("row", "i", "notice", (F.col("i") - F.col("j")).alias("start")).distinct()
    met = stored(met.join(known.select("notice", half.alias("half")), "notice").withColumn("step", F.floor(F.col("start") / F.col("half"))), "notice_places")

    places = met.select("row", "notice", "half", "step").distinct()
    texts = numbered.join(met.select("row").distinct(), "row", "left_semi").select("row", "doc_id", _shingles(F.col("text")).alias("own"))
    first = F.greatest((F.col("step") - 1) * F.col("half"), F.lit(0))
    end = (F.col("step") + 2) * F.col("half") + F.size("known.own")
    there = F.slice("texts.own", (first + 1).cast("int"), F.greatest(end - first, F.lit(0)).cast("int"))
    held = F.size(F.array_intersect(there, "wanted")) / F.size("wanted")
    verified = places.join(texts.alias("texts"), "row").join(known.alias("known"), "notice").select(
        "row", "doc_id", "notice", "license", "step", held.alias("held")
    ).where(F.col("held") >= min_containment)

    # Wordings that differ in a word or two are both retrieved; the closest one is meant.
    led = met.select("row", "i", "notice", "step").join(verified, ["row", "notice", "step"])
    led = led.withColumn("closest", F.max("held").over(Window.partitionBy("row", "i"))).where("held = closest")
    return led.groupBy("row", "license").agg(
        F.first("doc_id").alias("doc_id"), F.max("held").alias("containment"), F.min("i").cast("long").alias("first_word")
    ).select("doc_id", "license", "containment", "first_word")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return find_notices(table(spark, folder, "documents").select("doc_id", "text"))
