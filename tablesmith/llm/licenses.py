"""License detection for a tree of files.

A file's own license is read from its notices: the sentences that speak of a
license, with lines that a comment block or license file wraps joined again.
Each distinct notice is compared with the templates by the cosine of
their TF-IDF vectors.  License files also speak for their directory, and a
file without a notice takes the license of its nearest directory upwards.

Everything is DataFrame functions; only notices, not texts, are shuffled, and
equal notices are counted before they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..workspace import materialize

_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
#: Notices as licenses recommend them, and the openings of their texts.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction; the MIT License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted under the BSD License"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, the Creative Commons Attribution License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
)
#: Names by which headings and short notices call licenses, with the words that none other has.
NAMES = (
    ("MIT", "MIT License", ("mit",)),
    ("ISC", "ISC License", ("isc",)),
    ("Apache-2.0", "Apache License 2.0", ("apache",)),
    ("BSD-2-Clause", "BSD 2-Clause License", ("bsd", "2")),
    ("BSD-3-Clause", "BSD 3-Clause License", ("bsd", "3")),
    ("Unlicense", "Unlicense", ("unlicense",)),
)
#: Sentences that licenses without a usual header begin with.
OPENINGS = (
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
NOTICE = r"(?i)\b(?:(?:un)?licen[sc]e[sd]?|redistribution|permission is hereby|permission to use|unencumbered)\b"
#: A declared license expression, as in ``MIT`` or ``Apache-2.0 OR MIT``.
DECLARED = r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[A-Za-z0-9.+()-]+)*)"
#: A line end with the comment marks around it.
_LINE_END = r"[ \t]*(?:\*+/|-->)?[ \t]*\r?\n[ \t]*(?:/\*+|\*+/?|//+!?|#+|;+|--+|%+|<!--)?[ \t]*"
LICENSE_FILE = r"(?i)^(?:un)?(?:licen[sc]e|copying|notice)(?:[.\-_].*)?$"
LEAST_COSINE = 0.7


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _templates() -> list[tuple[str, str, tuple[str, ...]]]:
    """(license, text, words that a notice must have to be taken for it)."""
    short = [(name, form.format(called), words) for name, called, words in NAMES for form in ("{}", "The {}", "Licensed under the {}", "Licensed under the {}, see LICENSE for details")]
    return [(name, text, ()) for name, text in TEMPLATES + OPENINGS] + short


def match_notices(notices: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """notice, license and score of the distinct notices that resemble a
    template.  ``notices`` has notice and n, the files that hold it; how rare
    a term is follows from all of them.  Ties go to the first name."""
    listed = _templates()
    row = lambda i, name, text, words: F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("text"), F.array(*map(F.lit, words)).cast("array<string>").alias("words"))
    templates = materialize(notices.sparkSession.range(1).select(F.inline(F.array(*(row(i, *t) for i, t in enumerate(listed))))))
    counted = lambda df, *keys: df.select(*keys, F.explode(_terms(F.col("text"))).alias("term")).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))
    terms = materialize(counted(notices.withColumnRenamed("notice", "text").withColumn("notice", F.col("text")), "notice", "n"))
    total = F.lit((notices.agg(F.sum("n")).first()[0] or 0) + len(listed))
    template_terms = counted(templates, "template", "license")
    found = terms.select("term", "n").unionByName(template_terms.select("term", F.lit(1).cast("long").alias("n"))).groupBy("term").agg(F.sum("n").alias("df"))
    rarity = materialize(found.select("term", (F.log((1 + total) / (1 + F.col("df"))) + 1).alias("idf")))
    weighed = lambda df: df.join(broadcast_if_small(rarity), "term").withColumn("w", (1 + F.log("tf")) * F.col("idf"))
    mine, theirs = materialize(weighed(terms)), weighed(template_terms)
    length = lambda df, *keys: df.groupBy(*keys).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    sizes = length(theirs, "template").withColumnRenamed("length", "template_length")
    # A template has a few dozen terms and their number is fixed, so both tables can be sent around.
    dots = mine.select("notice", "term", "w").join(F.broadcast(theirs.select("template", "license", "term", F.col("w").alias("v"))), "term").groupBy("notice", "template", "license").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    scored = dots.join(F.broadcast(sizes), "template").join(length(mine, "notice"), "notice").withColumn("score", F.round(F.col("dot") / (F.col("length") * F.col("template_length")), 6))
    meant = F.size(F.array_except("words", _terms(F.col("notice")))) == 0
    best = scored.where(F.col("score") >= least_cosine).join(F.broadcast(templates.select("template", "words")), "template").where(meant).groupBy("notice").agg(F.min(F.struct((-F.col("score")).alias("s"), "license")).alias("best"))
    return best.select("notice", F.col("best.license").alias("license"), (-F.col("best.s")).alias("score"))


def scan_licenses(files: DataFrame, id_col: str = "path", path_col: str = "path", text_col: str = "text", least_cosine: float = LEAST_COSINE) -> DataFrame:
    """The license of every row of ``files``: ``id_col``, path, license, score
    (the cosine), origin (own, inherited or none) and license_path (the
    directory it is inherited from).

    Whole texts are searched.  A declared license expression comes before all
    notices.  A file with several notices has the license of
    the best match; single lines count only if no whole sentence matches, as a
    wrapped line may lack the version.  Null and empty texts have no notice, a null path has no
    directory, repeated rows come back as given, and an empty table gives an
    empty one."""
    text = F.coalesce(text_col, F.lit(""))
    # Most texts have no notice, and joining their lines would be in vain.
    lines = F.when(text.rlike(NOTICE), F.regexp_replace(text, _LINE_END, "\n")).otherwise("")
    joined = F.regexp_replace(F.regexp_replace(lines, r"\n{2,}", "\u2029"), r"\n", " ")
    # Both BSD licenses say the same but for the clause on names.
    two_clauses = joined.rlike(r"(?i)redistributions\s+in\s+binary\s+form") & ~joined.rlike(r"(?i)neither\s+the\s+name|used\s+to\s+endorse")
    notices = lambda parts, wrapped: F.transform(F.filter(parts, lambda s: s.rlike(NOTICE)), lambda s: F.struct(F.lit(wrapped).alias("line"), F.trim(s).alias("notice")))
    held = F.array_distinct(F.concat(notices(F.split(joined, r"\u2029|(?<=[.!?])(?<!\bv\.)\s"), False), notices(F.split(text, r"\n|(?<=[.;!?])\s"), True)))
    directory, name = F.regexp_extract(path_col, r"^(.*)/", 1), F.regexp_extract(path_col, r"([^/]*)$", 1)
    rows = materialize(files.select(F.col(id_col).alias("_id"), F.col(path_col).alias("path"), directory.alias("directory"), F.coalesce(name.rlike(LICENSE_FILE), F.lit(False)).alias("is_license"), held.alias("held"), F.nullif(F.regexp_extract(lines, DECLARED, 1), F.lit("")).alias("declared"), two_clauses.alias("two_clauses")).withColumn("_row", F.monotonically_increasing_id()))

    each = rows.select("_row", "directory", "is_license", "two_clauses", F.inline("held"))
    matched = broadcast_if_small(materialize(match_notices(each.groupBy("notice").agg(F.count_distinct("_row").alias("n")), least_cosine)))
    named = each.join(matched, "notice").select("_row", "directory", "is_license", "line", F.col("score").alias("score"), F.when(F.col("two_clauses") & (F.col("license") == "BSD-3-Clause"), "BSD-2-Clause").otherwise(F.col("license")).alias("license"))
    declared = rows.where("declared is not null").select("_row", "directory", "is_license", F.lit(False).alias("line"), F.lit(2.0).alias("score"), F.col("declared").alias("license"))
    best = F.min(F.struct("line", (-F.col("score")).alias("s"), "license"))
    own = materialize(named.unionByName(declared).groupBy("_row", "directory", "is_license").agg(best.alias("best")))

    speaking = own.where("is_license").groupBy("directory").agg(F.min("best").alias("above")).withColumnRenamed("directory", "up")
    parts = F.split("directory", "/")
    upwards = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    climbs = rows.where("path is not null").select("directory").distinct().select("directory", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), upwards))).alias("up"))
    nearest = climbs.join(speaking, "up").groupBy("directory").agg(F.max(F.struct(F.length("up").alias("depth"), "up", "above")).alias("near"))

    judged = rows.drop("held", "is_license", "declared", "two_clauses").join(broadcast_if_small(own.select("_row", "best")), "_row", "left").join(broadcast_if_small(materialize(nearest)), "directory", "left")
    chosen, mine = F.coalesce("best", "near.above"), F.col("best").isNotNull()
    return judged.select(
        F.col("_id").alias(id_col),
        *([F.col("path")] if id_col != "path" else []),
        chosen["license"].alias("license"),
        F.least(-chosen["s"], F.lit(1.0)).alias("score"),
        F.when(mine, "own").when(F.col("near").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(~mine, F.col("near.up")).alias("license_path"),
    )
