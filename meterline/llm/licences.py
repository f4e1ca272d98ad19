"""Licences of files from their headers, from licence files and from folders.

Passages of a file are compared with licence templates by the cosine of
sparse TF-IDF vectors. A passage can only be near a template when it holds
one of the template's weightiest terms, so all other text is passed over by
one search for those terms. Files without a licence of their own inherit
that of the nearest folder above them that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import stored

# Licence id and wording of notices as they stand in headers and licence files.
# Relatives such as the GNU licences go by one name here and are told apart afterwards.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    # Titles of licence files.
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    # A tag that names a licence by its id.
    ("SPDX", "SPDX-License-Identifier"),
]
TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
NEAR = 0.7
# English function words, which the vectors leave out.
COMMON = set("a an and any are as at be by can do for from in into is it may not of on or so that the this to under whom "
             "with you your".split())
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-][^/]*)?$"
# Names of files that hold a licence whatever their text, unlike notices and code such as license.py.
LICENCE_TEXT = r"(?i)(^|/)(licen[cs]e|copying)(-[^/.]*(\.[0-9]+)?)?(\.(txt|md|rst|html?|lesser))?$"


class Templates:
    """TF-IDF vectors of licence templates, of unit length.

    Terms that no template holds weigh as the rarest ones, so other text
    around a notice makes a passage less like it.
    """

    def __init__(self, templates: Sequence[tuple[str, str]] = TEMPLATES, near: float = NEAR) -> None:
        self.names = [name for name, _ in templates]
        self.near = near
        terms = [Counter(t for t in re.findall(TERM, text.lower()) if t not in COMMON) for _, text in templates]
        spread = Counter(term for counts in terms for term in counts)
        self.rarest = math.log(1 + len(terms)) + 1
        self.idf = {term: math.log((1 + len(terms)) / (1 + n)) + 1 for term, n in spread.items()}
        self.vectors = []
        for counts in terms:
            vector = {term: n * self.idf[term] for term, n in counts.items()}
            length = math.sqrt(sum(w * w for w in vector.values()))
            self.vectors.append({term: w / length for term, w in vector.items()})

    def telling_terms(self) -> list[str]:
        """Terms of which every passage near a template has at least one.

        The other terms of a template together are too light to reach the
        cosine, whatever the passage. Long words are taken first and numbers
        last, since a search for rare words passes over most texts.
        """
        telling = set()
        for vector in self.vectors:
            rest = 1.0
            for term, weight in sorted(vector.items(), key=lambda item: (item[0][0].isdigit(), -len(item[0]), item[0])):
                if rest < self.near ** 2 - 1e-9:
                    break
                telling.add(term)
                rest -= weight * weight
        return sorted(telling)


def exact_licence(licence: Column, passage: Column) -> Column:
    """The relative of ``licence`` that a passage names by its distinguishing terms and version.

    Notices of one family differ in a word or a number only, so they are
    near the same template.
    """
    text = F.lower(passage)
    number = F.regexp_extract(text, r"[a-z][\s.,-]*([1-4](?:\.[0-9])?)(?![0-9.]*[0-9])", 1)
    version = F.when(number == "", F.regexp_extract(licence, r"[0-9.]+$", 0)).when(
        F.length(number) == 1, F.concat(number, F.lit(".0"))).otherwise(number)

    def part(pattern: str, name: str) -> Column:
        return F.when(text.rlike(pattern), name).otherwise("")

    gnu = F.concat(F.when(text.contains("affero"), "A").otherwise(part(r"\b(lesser|library) general\b", "L")),
                   F.lit("GPL-"), version)
    commons = F.concat(F.lit("CC-BY"), part(r"\bnc\b|non-?commercial", "-NC"), part(r"\bsa\b|share-?alike", "-SA"),
                       part(r"\bnd\b|no-?deriv", "-ND"), F.lit("-"), version)
    return (F.when(licence.startswith("GPL-"), gnu).when(licence.startswith("CC-BY-"), commons)
            .when(licence.rlike("^(Apache|MPL|EPL)-"), F.concat(F.regexp_extract(licence, "^[A-Za-z]+-", 0), version))
            .otherwise(licence))


def named_in_text(licence: Column, text: Column) -> Column:
    """The licence that the whole text tells where the passage near a template leaves it open.

    A tag names its licence, or an expression of several, by id. BSD licences
    share their opening; the clauses that follow tell which it is.
    """
    one = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
    tag = F.regexp_extract(text, rf"(?i:SPDX-License-Identifier):[ \t]*({one}(?: (?:AND|OR|WITH) {one})*)", 1)
    endorse = text.rlike(r"(?i)\bendorse or promote\b|\b3[- ]clause\b")
    shorter = text.rlike(r"(?i)\bredistributions in binary form\b|\b2[- ]clause\b")
    return (F.when(licence == "SPDX", F.nullif(tag, F.lit("")))
            .when((licence == "BSD-3-Clause") & shorter & ~endorse, "BSD-2-Clause").otherwise(licence))


def best_template(passage: Column, templates: Templates) -> Column:
    """Struct (cosine, licence) by the template nearest to a passage, NULL below the least cosine."""
    terms = sorted(templates.idf)
    weigh = F.create_map(*[x for term in terms for x in (F.lit(term), F.array(
        F.lit(templates.idf[term]), *[F.lit(templates.idf[term] * v.get(term, 0.0)) for v in templates.vectors]))])
    unknown = F.array(F.lit(templates.rarest), *[F.lit(0.0)] * len(templates.vectors))
    words = F.array_sort(F.filter(F.regexp_extract_all(F.lower(passage), F.lit(TERM), F.lit(0)),
                                  lambda word: ~word.isin(sorted(COMMON))))
    # One pass over the sorted terms: the n-th copy of a term adds (2n - 1) * idf^2 to the squared length.
    start = F.struct(F.lit("").alias("term"), F.lit(0.0).alias("copies"), F.lit(0.0).alias("square"),
                     F.array(*[F.lit(0.0)] * len(templates.vectors)).alias("dots"))

    def add(so_far: Column, word: Column) -> Column:
        copies = F.when(so_far["term"] == word, so_far["copies"] + 1.0).otherwise(F.lit(1.0))
        weights = F.coalesce(F.try_element_at(weigh, word), unknown)
        return F.struct(word.alias("term"), copies.alias("copies"),
                        (so_far["square"] + (2.0 * copies - 1.0) * weights[0] * weights[0]).alias("square"),
                        F.zip_with(so_far["dots"], F.slice(weights, 2, len(templates.vectors)),
                                   lambda a, b: a + b).alias("dots"))

    def finish(sums: Column) -> Column:
        names = F.array(*[F.lit(name) for name in templates.names])
        scored = F.zip_with(sums["dots"], names, lambda dot, name: F.struct(
            F.coalesce(F.try_divide(dot, F.sqrt(sums["square"])), F.lit(0.0)).alias("cosine"), name.alias("licence")))
        return F.array_max(scored)

    best = F.aggregate(words, start, add, finish)
    near = F.filter(F.array(best), lambda b: b["cosine"] >= templates.near)
    return F.get(F.transform(near, lambda b: F.struct(
        b["cosine"].alias("cosine"), exact_licence(b["licence"], passage).alias("licence"))), F.lit(0))


def own_licences(files: DataFrame, templates: Templates) -> DataFrame:
    """path, folder, is_licence and found (cosine, licence) of every file (path, text).

    Passages are the lines, paragraphs and sentences of the whole text, without
    comment marks; the nearest one counts.
    """
    # A gap comes first in the pattern, so that the search tries the terms at the start of words only.
    telling = r"(?i)(?:^|[^a-z0-9])(?:" + "|".join(map(re.escape, templates.telling_terms())) + r")(?![a-z0-9])"
    passages = F.array_distinct(F.concat(F.split("text", r"\R|:(?<=License-Identifier:)"), F.split("text", r"\R\s*\R"),
                                         F.split("text", r"(?<=[.!?;])\s+")))
    scored = F.when(F.col("text").rlike(telling), F.array_max(F.transform(
        F.filter(passages, lambda p: p.rlike(telling)), lambda p: best_template(p, templates))))
    # An array of one or none, so that the search runs once for each text.
    found = F.get(F.transform(F.filter(F.array(scored), lambda best: best.isNotNull()), lambda best: F.struct(
        best["cosine"].alias("cosine"), named_in_text(best["licence"], F.col("text")).alias("licence"))), F.lit(0))
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    return files.select("path", F.coalesce(folder, F.lit("")).alias("folder"),
                        F.coalesce(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE), F.lit(False)).alias("is_licence"),
                        found.alias("found"))


def scan_licences(files: DataFrame, templates: Templates | None = None) -> DataFrame:
    """Licence of every file (path, text): path, licence, cosine, inherited_from.

    ``inherited_from`` is the folder whose licence file decides for a file
    without a notice of its own. Of several licence files in a folder the
    nearest to a template counts. Without any, licence is NULL, as it is below
    a folder whose own licence file is like no template. NULL texts
    have no notice, NULL paths no folder. Repeated rows are kept.
    """
    own = stored(own_licences(files, templates or Templates()), "own_licences")
    decides = F.col("is_licence") & (F.col("found").isNotNull() | F.col("path").rlike(LICENCE_TEXT))
    of_folder = own.filter(decides & F.col("path").isNotNull()).groupBy(
        F.col("folder").alias("above")).agg(F.max("found").alias("inherited"))
    names = F.split("folder", "/")
    folders = own.filter("found is null and path is not null").select("folder").distinct().select(
        "folder", F.posexplode(F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(
            F.slice(names, 1, n), "/"))).alias("depth", "above"))
    nearest = stored(folders.join(of_folder, "above").groupBy(F.col("folder").alias("under"))
                     .agg(F.max_by(F.struct("above", "inherited"), "depth").alias("nearest")), "folder_licences")
    both = own.join(nearest, (own["folder"] == nearest["under"]) & own["found"].isNull(), "left")
    return both.select("path", F.coalesce("found.licence", "nearest.inherited.licence").alias("licence"),
                       F.col("found.cosine").alias("cosine"), F.col("nearest.above").alias("inherited_from"))
