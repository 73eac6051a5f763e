"""Which licence each file of a source tree is under."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from archivum.llm.frames import identify, text_of
from archivum.session import materialize

# GNU licences: identifier, name, version, and date as their titles give it.
GNU_LICENCES = [
    ("GPL-1.0", "General Public License", "1", "February 1989"),
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
    ("GFDL-1.2", "Free Documentation License", "1.2", "November 2002"),
    ("GFDL-1.3", "Free Documentation License", "1.3", "3 November 2008"),
]
GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
              "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")

WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:"""
MIT_REST = """The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH
THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies."""

# Short licences whole; of long ones the title and the standard header; and the usual one-line notices.
TEMPLATES = [
    ("MIT", f"{MIT_GRANT} {MIT_REST}"),
    ("MIT", MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("BSD-2-Clause", f"{BSD_TERMS} {WARRANTY}"),
    ("BSD-3-Clause", f"{BSD_TERMS} {BSD_ENDORSEMENT} {WARRANTY}"),
    ("ISC", ISC),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
     the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
     distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("Artistic-1.0", 'The "Artistic License"'),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *[(licence, f"GNU {name} Version {version}, {date}") for licence, name, version, date in GNU_LICENCES],
    *[(licence, GNU_HEADER.format(name=name, version=version)) for licence, name, version, _ in GNU_LICENCES],
    *[(licence, f"This work is licensed under the GNU {name}, version {version}.") for licence, name, version, _ in GNU_LICENCES],
]
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)(-[\w-]*(\.[0-9]+)*)?(\.(txt|md|rst|html|lesser|lib))?$"


def default_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TEMPLATES, "licence string, text string")


def words(text: Column) -> Column:
    """Lower-case words and numbers; a version such as 2.0 is one number."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def passages(text: Column, name: Column) -> Column:
    """What is compared with templates: each line, each paragraph, and a licence file's whole text or a code file's header.

    The header is the leading run of lines that start with a comment sign or are empty.
    """
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(r"^\s*[^\s#*;%/<!\"'-]")), True)
    header = F.array_join(F.slice(lines, 1, F.when(code > 0, code - 1).otherwise(F.size(lines)).cast("int")), "\n")
    block = F.when(F.coalesce(name.rlike(LICENCE_FILE), F.lit(False)), text).otherwise(header)
    return F.array_distinct(F.concat(lines, F.split(text, r"\n[^\p{L}\p{N}]*\n"), F.array(block)))


def template_vectors(files: DataFrame, templates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rarity ``idf`` of each template word over all ``files``, and the templates as vectors of length 1.

    Both are as small as the templates, whatever the number of files.
    """
    known = templates.select("licence", F.xxhash64("licence", "text").alias("template"), F.explode(words(F.col("text"))).alias("word"))
    known = materialize(known.groupBy("template", "licence", "word").agg(F.count(F.lit(1)).alias("tf")))
    vocabulary = F.lit([r.word for r in known.select("word").distinct().collect()])
    total = files.count()
    found = files.select(F.explode(F.array_intersect(words(F.col("text")), vocabulary)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = materialize(known.select("word").distinct().join(found, "word", "left").select(
        "word", (F.log((1 + F.lit(total)) / (1 + F.coalesce("df", F.lit(0)))) + 1).alias("idf")))
    weighted = known.join(rarity, "word").withColumn("w", (1 + F.log("tf")) * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("template")))
    return rarity, materialize(weighted.select("template", "licence", "word", (F.col("w") / norm).alias("v")))


def telling_words(vectors: DataFrame, least: float) -> list[str]:
    """Words of which a passage must have one to reach a cosine of ``least`` with any template.

    Of each template they are the heaviest ones: the others together are shorter than ``least``.
    """
    lighter = Window.partitionBy("template").orderBy("v", "word")
    return [r.word for r in vectors.withColumn("rest", F.sum(F.col("v") * F.col("v")).over(lighter))
            .where(F.col("rest") >= least * least * (1 - 1e-9)).select("word").distinct().collect()]


def score_passages(found: DataFrame, rarity: DataFrame, vectors: DataFrame) -> DataFrame:
    """The best template for each passage (``passage_id``, ``words``) by TF-IDF cosine: ``licence`` and ``cosine``.

    Words that no template has weigh as much as the average template word.
    """
    usual = rarity.agg(F.avg("idf")).first()[0] or 1.0
    counted = found.select("passage_id", F.explode("words").alias("word")).groupBy("passage_id", "word").agg(F.count(F.lit(1)).alias("tf"))
    weighted = materialize(counted.join(rarity, "word", "left").select(
        "passage_id", "word", ((1 + F.log("tf")) * F.coalesce("idf", F.lit(usual))).alias("w")))
    norms = weighted.groupBy("passage_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    sums = weighted.join(vectors, "word").groupBy("passage_id", "template", "licence").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    best = sums.groupBy("passage_id").agg(F.max(F.struct("dot", "licence")).alias("best"))
    return best.join(norms, "passage_id").select("passage_id", (F.col("best.dot") / F.col("norm")).alias("cosine"), "best.licence")


def find_licences(files: DataFrame, templates: DataFrame | None = None, *, least: float = 0.75) -> DataFrame:
    """One row per file (``path``, ``text``): ``row_id``, ``doc_id``, ``path``, ``licence``, ``cosine``, ``origin``.

    A file's own licence counts first (``origin`` 'own'): that of the template most similar to one of its ``passages``,
    from a cosine of ``least`` on. Other files take the licence of the nearest directory above them that has a licence
    file (``origin`` 'inherited'). If that one is not recognized, they have none, as a licence further up doesn't cover
    them; neither does a licence file inherit. Directories are joined once each, not per file. ``templates``
    (``licence``, ``text``) must be few enough for the driver.

    Ties go to the licence that is last in the alphabet. Null texts have no notice; null paths inherit nothing.
    """
    templates = templates if templates is not None else default_templates(files.sparkSession)
    folder, name = F.regexp_extract("path", r"^(.*?)/?[^/]*$", 1), F.regexp_extract("path", r"([^/]*)$", 1)
    all_files = identify(files, "path", "text").select("row_id", F.col("row.doc_id").alias("doc_id"),
                                   F.col("row.path").alias("path"), text_of().alias("text"))
    rarity, vectors = template_vectors(all_files, templates)
    telling = F.lit(telling_words(vectors, least)).cast("array<string>")
    parts = (all_files.where(F.arrays_overlap(words(F.col("text")), telling))
             .select("row_id", F.explode(passages(F.col("text"), name)).alias("text"))
             .select("row_id", words(F.col("text")).alias("words")).where(F.arrays_overlap("words", telling)))
    parts = materialize(parts.withColumn("passage_id", F.xxhash64("words")))
    scored = score_passages(parts.dropDuplicates(["passage_id"]), rarity, vectors).where(F.col("cosine") >= least)
    own = materialize(parts.select("row_id", "passage_id").join(scored, "passage_id").groupBy("row_id").agg(F.max(F.struct("cosine", "licence")).alias("own")))
    placed = materialize(all_files.select("row_id", "doc_id", "path", folder.alias("folder"), F.coalesce(name.rlike(LICENCE_FILE), F.lit(False)).alias("states"))
                         .join(own, "row_id", "left"))

    none = F.struct(F.lit(0.0).alias("cosine"), F.lit(None).cast("string").alias("licence"))
    stated = materialize(placed.where("states").groupBy(F.col("folder").alias("above")).agg(F.max(F.coalesce("own", none)).alias("licence")))
    steps = F.split("folder", "/")
    chain = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (placed.where("own IS NULL AND NOT states AND folder IS NOT NULL").select("folder").distinct()
               .select("folder", F.posexplode(F.array_distinct(chain)).alias("depth", "above")).join(stated, "above")
               .groupBy("folder").agg(F.max_by("licence", "depth").alias("inherited")))
    above = F.when(~F.col("states") & F.col("inherited.licence").isNotNull(), F.col("inherited"))
    result = F.coalesce("own", above)
    return placed.join(materialize(nearest), "folder", "left").select(
        "row_id", "doc_id", "path", result["licence"].alias("licence"), result["cosine"].alias("cosine"),
        F.when(F.col("own").isNotNull(), "own").when(above.isNotNull(), "inherited").alias("origin"))
