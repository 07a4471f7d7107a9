"""Find licence notices in texts: MinHash bands retrieve templates, exact containment decides.

Texts are read in overlapping windows, each twice as long as the templates it is meant for, so every notice lies
whole in one window. A window and a template are compared if any of their BANDS minima agree. A window that
holds four fifths of a template's shingles has at least a fifth of all shingles in common with it, so they are
missed with a probability below 0.8 ** BANDS, one in a thousand. All work is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BANDS = 32
SHINGLE = 5

# Licences and what texts call them.
NAMES = {
    "MIT": ["MIT License", "terms of the MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD": ["BSD License", "terms of the BSD License"],
    "ISC": ["ISC License", "terms of the ISC License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "GPL": ["GNU General Public License", "GNU GPL License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2", "GNU General Public License 2.0", "GNU GPL version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3", "GNU General Public License 3.0", "GNU GPL version 3", "GNU GPL v3"],
    "LGPL": ["GNU Lesser General Public License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3", "GNU LGPL version 3", "GNU LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License", "GNU Affero General Public License, version 3", "GNU Affero General Public License v3", "GNU AGPL version 3", "GNU AGPL v3"],
    "BSL-1.0": ["Boost Software License", "Boost Software License, Version 1.0"],
}
# How texts say that a licence holds; the licence's name follows.
SAID = ["licensed under the", "released under the", "distributed under the", "available under the", "published under the", "covered by the"]

# Creative Commons licences: the letters in their short names and what these stand for.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Longer notices, as their licences word them.
NOTICES = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
}
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
    "Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
GNU_HEADERS = {
    "GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"), "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"), "AGPL-3.0": ("Affero General Public License", "3"),
}


def known_notices() -> list[tuple[str, str]]:
    """Licence and wording of every notice that the scan knows."""
    found = [(license, f"{said} {name}") for license, names in NAMES.items() for name in names for said in SAID]
    for letters, words in CREATIVE_COMMONS.items():
        found += [(f"CC-{letters}-4.0", f"licensed under {name}") for name in (f"CC {letters} 4.0", f"a Creative Commons {words} 4.0 International License")]
    found += [(license, GNU_HEADER.format(*parts)) for license, parts in GNU_HEADERS.items()]
    return found + [(license, text) for license, texts in NOTICES.items() for text in texts]


def shingle_hashes(text: Column) -> Column:
    """Hashes of the runs of five words of a text, in order; letter case and punctuation don't count."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    # The array of one element gives the words a name, so that they are found once and not for every run.
    return F.transform(
        F.array(words),
        lambda w: F.transform(
            F.when(F.size(w) >= SHINGLE, F.sequence(F.lit(0), F.size(w) - SHINGLE)), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)])
        ),
    )[0]


def band_minima(shingles: Column) -> Column:
    """For each band the smallest hash of the shingles under the band's own hash function."""

    def smallest(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band))))

    return F.array(*[smallest(band) for band in range(BANDS)])


def template_table(spark: SparkSession, notices: Iterable[tuple[str, str]]) -> DataFrame:
    """``license, template, reach`` of every notice; reach is the power of two its shingles fit in."""
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in notices]))
    texts = spark.range(1, numPartitions=1).select(rows.alias("n")).select("n.license", "n.text")
    shingles = texts.select("license", F.array_distinct(shingle_hashes(F.col("text"))).alias("template")).where(F.size("template") > 0).distinct()
    return shingles.withColumn("reach", F.pow(F.lit(2), F.ceil(F.log2(F.size("template").cast("double")))).cast("int"))


def find_licenses(docs: DataFrame, notices: Iterable[tuple[str, str]] | None = None, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence notices in every whole text of ``docs``.

    ``notices`` are pairs of a licence and a wording of five words or more. Returns one row per id and licence found:
    id, ``license``, ``containment`` (the largest share of a notice's five-word shingles in one window, at least
    ``percent`` / 100) and ``word`` (where the notice begins). Licences are worded alike, so where notices overlap the
    one with most shingles in the text counts, and a notice stays if it counts for half of its words. Texts without
    a notice, null texts among them, have no row. Rows repeated with one id count once; other columns are ignored.
    """
    templates = template_table(docs.sparkSession, known_notices() if notices is None else notices)
    # As many rows as there are notices.
    known = templates.collect()
    values = sorted({v for row in known for v in row["template"]})
    reaches = sorted({row["reach"] for row in known})

    hashed = docs.select(F.col(id_col).alias("_id"), shingle_hashes(F.col(text_col)).alias("_all"))
    # A window without any shingle of a template can agree with none in a band.
    places = F.filter(F.transform("_all", lambda s, i: F.when(s.isin(values), i)), lambda i: i.isNotNull())
    touched = hashed.withColumn("_places", places).where(F.size("_places") > 0).withColumn("_reach", F.explode(F.array(*[F.lit(r) for r in reaches])))
    # Windows begin at every multiple of reach; two of them hold a place.
    numbers = F.transform("_places", lambda i: F.floor(i / F.col("_reach")).cast("int"))
    numbers = F.filter(F.array_union(numbers, F.transform(numbers, lambda n: n - 1)), lambda n: n >= 0)
    begin = F.col("_number") * F.col("_reach")
    windows = touched.select("_id", "_reach", "_all", F.explode(numbers).alias("_number"))
    windows = windows.select("_id", "_reach", begin.alias("_begin"), F.slice("_all", begin + 1, F.col("_reach") * 2).alias("_shingles"))

    banded = windows.select("*", F.posexplode(band_minima(F.col("_shingles"))).alias("_band", "_low"))
    bands = templates.select("license", "template", "reach", F.posexplode(band_minima(F.col("template"))).alias("band", "low"))
    same = (F.col("_reach") == F.col("reach")) & (F.col("_band") == F.col("band")) & (F.col("_low") == F.col("low"))
    pairs = banded.join(F.broadcast(bands), same).select("_id", "_begin", "_shingles", "license", "template").distinct()
    # Most shingles in common say by how many words the notice is shifted in the window; only what stands there counts.
    matches = F.transform("_shingles", lambda s, i: F.struct(i.alias("at"), F.array_position("template", s).alias("of")))
    shifts = F.transform(F.filter(matches, lambda p: p["of"] > 0), lambda p: p["at"] + 1 - p["of"])
    votes = F.transform(F.array_distinct("_shifts"), lambda x: F.struct(F.size(F.filter("_shifts", lambda y: y == x)).alias("votes"), x.alias("shift")))
    placed = pairs.withColumn("_shifts", shifts).where(F.size("_shifts") > 0).withColumn("_shift", F.array_max(votes)["shift"].cast("int"))
    size = F.size("template")
    spare = F.floor(size / 8).cast("int")
    start = F.greatest(F.lit(0), F.col("_shift") - spare)
    equal = F.size(F.array_intersect("template", F.slice("_shingles", start + 1, F.greatest(F.lit(0), F.col("_shift") + size + spare - start))))
    found = placed.withColumn("equal", equal).withColumn("share", equal / size).where(F.col("share") * 100 >= percent)
    first = F.greatest(F.lit(0), F.col("_begin") + F.col("_shift"))
    found = found.select("_id", "license", "equal", "share", first.alias("first"), (first + size + SHINGLE - 2).alias("last")).distinct()

    # Every word of a notice goes to the best one that covers it.
    notice = F.struct("equal", "share", "license", (-F.col("first")).alias("back"), "last")
    covered = found.select("_id", notice.alias("notice"), F.explode(F.sequence("first", "last")).alias("word"))
    winners = covered.groupBy("_id", "word").agg(F.max("notice").alias("notice")).groupBy("_id", "notice").agg(F.count(F.lit(1)).alias("words"))
    kept = winners.where(F.col("words") * 2 >= F.col("notice.last") + F.col("notice.back") + 1)
    best = kept.groupBy("_id", "notice.license").agg(F.max(F.struct("notice.share", "notice.back")).alias("best"))
    return best.select(F.col("_id").alias(id_col), "license", F.col("best.share").alias("containment"), (-F.col("best.back")).cast("int").alias("word"))
