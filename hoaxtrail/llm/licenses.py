"""Finding licence notices in documents with MinHash over overlapping windows.

Templates and text windows of about their length are hashed to MinHash values.
A window that shares one with a template is compared with it exactly. The
number of values is chosen so that a window holding most of a template shares
none of them less than once in a million times.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoaxtrail.llm.steps import saved

#: How the common licences are named in files and pages: short notices, usual headers and the beginnings of the full texts.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, "
        "AND DISTRIBUTION",
    ],
    "GPL-2.0": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
        "any later version.",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}
SHINGLE = 5
CONTAINMENT = 0.8
MISS = 1e-6
#: Notices up to this many times longer than others are searched for in the same windows.
_SPREAD = 1.5


def _words(text: Column) -> Column:
    """Words in lower case and without punctuation."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _needed_words(words: list[str], containment: float) -> set[str]:
    """Long words, of which a text must have at least one: without all of them it lacks too many of a notice's shingles."""
    left = {tuple(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}
    least, needed = math.ceil(containment * len(left) - 1e-9), set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if len(left) < least:
            break
        if any(word in shingle for shingle in left):
            needed.add(word)
            left = {shingle for shingle in left if word not in shingle}
    return needed


def _shingles(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``shingles``: hashes of each five words in a row."""

    def joined(hashes: Column) -> Column:
        count = F.greatest(F.size(hashes) - SHINGLE + 1, F.lit(0))
        return F.transform(F.arrays_zip(*(F.slice(hashes, k + 1, count) for k in range(SHINGLE))), lambda s: F.xxhash64(s))

    # As the only element of an array, the words are computed once however often they are used.
    once = F.array(F.transform(_words(text), lambda w: F.xxhash64(w)))
    return rows.withColumn("shingles", F.transform(once, joined)[0])


def _minhashes(shingles: Column, count: int) -> Column:
    """The smallest of the shingles' hashes under each of ``count`` hash functions."""

    def lowest(k: int) -> Column:
        return F.xxhash64(F.lit(k), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(k)))))

    return F.array(*map(lowest, range(count)))


def _by_length(sizes: Sequence[int]) -> list[list[int]]:
    """The notices' numbers in groups of similar size, the longest first."""
    groups: list[list[int]] = []
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        if groups and sizes[groups[-1][0]] <= _SPREAD * sizes[k]:
            groups[-1].append(k)
        else:
            groups.append([k])
    return groups


def _functions_needed(size: int, length: int, containment: float) -> int:
    """Hash functions after which a window of ``length`` shingles that holds a notice has most surely shared a value."""
    # At worst the window holds the least containment and is otherwise other text.
    shared = math.ceil(containment * size - 1e-9)
    similar = shared / (length + size - shared)
    return 1 if similar >= 1 else math.ceil(math.log(MISS) / math.log(1 - similar))


def find_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, license, first_word, containment) for each licence that a document gives notice of.

    ``notices`` has the texts by which each licence is known. One is found when a
    window of about one and a half times its length holds at least
    ``containment`` of its five-word shingles. first_word is where the best
    such window begins, in words; the first of equal ones. A licence whose
    shingles in the document are all part of another, longer match there isn't
    listed: a version 3 header is no version 2 header, though nearly the same.

    Null, empty and short texts hold none; notices of fewer than five words are
    never found. Repeated rows give repeated results only once. Rows with the
    same doc_id, or none, are listed together.
    """
    spark = docs.sparkSession
    texts = [(name, text) for name, of_license in notices.items() for text in of_license]
    named = _shingles(spark.createDataFrame(texts or [("", "")], "license string, text string"), F.col("text"))
    named = named.select("license", _words(F.col("text")).alias("words"), F.array_distinct("shingles").alias("notice"))
    # As many rows as the notices given.
    known = named.where(F.size("notice") > 0).collect()
    if not known:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0).alias("first_word"), F.lit(0.0).alias("containment")).limit(0)
    groups = _by_length([len(r["notice"]) for r in known])
    # A text without any of the words that a group's notices need can't hold one of them.
    may_hold = [
        reduce(or_, (F.lower("text").contains(w) for w in sorted({w for k in group for w in _needed_words(known[k]["words"], containment)})))
        for group in groups
    ]
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = rows.where(reduce(or_, may_hold)).withColumns({f"may_hold_{k}": test for k, test in enumerate(may_hold)})
    rows = saved(_shingles(rows, F.col("text")).drop("text"), "texts-with-notices")
    found = []
    for k, group in enumerate(groups):
        # A notice that repeats itself is longer than it has different shingles.
        longest = max(len(known[i]["words"]) for i in group) - SHINGLE + 1
        length = longest + (longest + 1) // 2
        functions = _functions_needed(len(known[group[-1]]["notice"]), length, containment)
        templates = spark.createDataFrame([(known[i]["license"], known[i]["notice"]) for i in group], "license string, notice array<long>")
        templates = templates.withColumn("value", F.explode(_minhashes(F.col("notice"), functions)))
        values = F.array(*(F.lit(r["value"]) for r in templates.select("value").distinct().collect()))
        starts = F.sequence(F.lit(0), F.greatest(F.size("shingles") - 1, F.lit(0)), F.lit(length - longest + 1))
        found.append(
            rows.where(f"may_hold_{k}")
            .select("doc_id", "shingles", F.explode(starts).alias("first_word"))
            .select("doc_id", "first_word", F.slice("shingles", F.col("first_word") + 1, length).alias("window"))
            .where(F.size("window") > 0)
            .withColumn("value", F.explode(F.array_intersect(_minhashes(F.col("window"), functions), values)))
            .join(F.broadcast(templates), "value")
            .withColumn("held", F.array_intersect("notice", "window"))
            .withColumn("containment", F.size("held") / F.size("notice"))
            .where(F.col("containment") >= containment)
            .select("doc_id", "license", "first_word", "containment", "held")
        )
    # The longest of equally complete notices says most about the licence.
    best = F.max(F.struct("containment", F.size("held").alias("size"), (-F.col("first_word")).alias("place"), "held")).alias("best")
    licenses = reduce(DataFrame.union, found).groupBy("doc_id", "license").agg(best)
    # At most one match for each licence.
    of_doc = licenses.groupBy("doc_id").agg(F.collect_list(F.struct("license", "best")).alias("found"))

    def part_of_another(match: Column) -> Column:
        held = match["best"]["held"]
        return F.exists("found", lambda o: (F.size(o["best"]["held"]) > F.size(held)) & (F.size(F.array_except(held, o["best"]["held"])) == 0))

    return of_doc.select("doc_id", F.explode(F.filter("found", lambda m: ~part_of_another(m))).alias("m")).select(
        "doc_id", "m.license", (-F.col("m.best.place")).alias("first_word"), F.col("m.best.containment").alias("containment")
    )
