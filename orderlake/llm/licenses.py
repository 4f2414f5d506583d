"""License scan: find license notices in texts, with DataFrame functions only.

Texts and templates become runs of five words (letters and digits, case folded).  A template is
searched in overlapping windows of three times its size, rounded up to a power of two; a window
and a template are compared exactly if any of ``HASHES`` one-row MinHash bands agrees.  A notice
contained at 80 % has a Jaccard similarity of at least 0.129 with its window, so it is missed
with a chance below two in a million.  Only windows that hold a run some template's MinHash
values come from can agree, so only those are hashed.

Some licenses share most of their text.  Of two that match, the one whose own passages are
missing is left out.

Null and empty texts, and templates of fewer than five words, match nothing.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.idfilter import likely_ids

WIDTH = 5
HASHES = 96
FEW_NOTICES = 10_000

#: Notices by which works name their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
}

#: More such notices; a license may have several.
MORE_NOTICES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "Released under CC0 1.0 Universal"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("GPL-1.0", "This work is licensed under the GNU General Public License, version 1"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("ISC", "Licensed under the ISC License"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Licensed under the MIT License"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0"),
]

#: Standard headers of source files.
HEADERS = [
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]
GNU_HEADERS = [
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free Software Foundation, "
    "either version {1} of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.",
    "under the terms of the GNU {0} version {1} as published by the Free Software Foundation",
]
GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}


def common_licenses() -> list[tuple[str, str]]:
    """License and text of the notices, standard headers and full texts of the common licenses."""
    headers = [(name, header.format(*words)) for name, words in GNU_LICENSES.items() for header in GNU_HEADERS]
    texts = [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in files("orderlake.llm").joinpath("license_texts").iterdir()]
    return [*NOTICES.items(), *MORE_NOTICES, *HEADERS, *headers, *sorted(texts)]


def _grams(text: str) -> Column:
    """Hashes of all runs of ``WIDTH`` words; the words are bound once, so that each is cut out once."""
    return F.expr(
        f"""transform(
            array(filter(split(lower({text}), '[^\\\\p{{L}}\\\\p{{N}}]+'), w -> w != '')),
            words -> if(size(words) >= {WIDTH}, transform(sequence(1, size(words) - {WIDTH - 1}), i -> xxhash64(slice(words, i, {WIDTH}))), null)
        )[0]"""
    )


def _least(runs: str, value: str) -> Column:
    """The least ``value`` of all ``runs`` (each called g) for each of ``HASHES`` seeds (s)."""
    return F.expr(f"transform(array({runs}), runs -> transform(sequence(1, {HASHES}), s -> array_min(transform(runs, g -> {value}))))[0]")


def _own(runs: str, other: str) -> str:
    return f"size(array_except({runs}, {other}.notice))"


#: Match a is explained by match b of another license: most runs that tell a's text from b's are missing, and more of them than the other way round.
_EXPLAINED = f"""a.license != b.license and 2 * {_own("a.lacks", "b")} > {_own("a.notice", "b")}
    and {_own("a.lacks", "b")} * greatest({_own("b.notice", "a")}, 1) > {_own("b.lacks", "a")} * {_own("a.notice", "b")}"""


def find_licenses(documents: DataFrame, notices: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``license``, ``containment`` and ``word`` (where the best window begins) of each notice found.

    ``notices`` (``license``, ``text``) may hold several texts of a license.  The runs of up to
    ``FEW_NOTICES`` are broadcast; those of more are joined by a shuffle.
    """
    few = F.broadcast if notices.count() <= FEW_NOTICES else lambda df: df
    templates = notices.distinct().select("license", F.xxhash64("license", "text").alias("template"), F.array_distinct(_grams("text")).alias("notice"))
    templates = templates.where("notice is not null").withColumn("span", F.expr("cast(power(2, ceil(log2(size(notice)))) as int)"))
    least = templates.select("span", "template", _least("notice", "struct(xxhash64(g, s) as value, g as gram)").alias("least"))
    marks = least.select("span", F.explode("least.gram").alias("gram")).distinct()
    bands = least.select("span", "template", F.col("least.value").alias("theirs"), F.posexplode("least.value").alias("band", "value"))

    texts = documents.select("doc_id", "text")
    placed = texts.select("doc_id", F.posexplode(_grams("text")).alias("at", "gram")).join(few(marks), "gram")
    starts = placed.select("doc_id", "span", F.explode(F.expr("transform(sequence(0, 2), k -> cast((at div span - k) * span as int))")).alias("word")).where("word >= 0")
    wanted = starts.groupBy("doc_id").agg(F.collect_set(F.struct("span", "word")).alias("wanted"))
    runs = likely_ids(texts, wanted, "doc_id").join(wanted, "doc_id").select("doc_id", "wanted", _grams("text").alias("grams"))
    cut = F.expr("transform(array(grams), all -> transform(wanted, w -> struct(w.span, w.word, array_distinct(slice(all, w.word + 1, 3 * w.span)) as held)))[0]")
    windows = runs.select("doc_id", F.explode(cut).alias("window")).select("doc_id", "window.*").where("size(held) > 0")
    hashed = windows.withColumn("ours", _least("held", "xxhash64(g, s)"))
    agreeing = hashed.select("*", F.posexplode("ours").alias("band", "value")).join(few(bands), ["span", "band", "value"])
    once = agreeing.where("array_position(zip_with(ours, theirs, (x, y) -> x = y), true) = band + 1").select("doc_id", "word", "held", "template")
    compared = once.join(few(templates), "template").withColumn("lacks", F.array_except("notice", "held"))
    matches = compared.withColumn("containment", (F.size("notice") - F.size("lacks")) / F.size("notice")).where(F.col("containment") * 100 >= percent)
    best = matches.groupBy("doc_id", "license", "template").agg(F.max(F.struct("containment", (-F.col("word")).alias("word"), "lacks", "notice")).alias("best"))
    found = best.groupBy("doc_id").agg(F.collect_list(F.struct("license", "best.*")).alias("found"))
    clear = found.select("doc_id", F.explode(F.expr(f"filter(found, a -> not exists(found, b -> {_EXPLAINED}))")).alias("match")).select("doc_id", "match.*")
    named = clear.groupBy("doc_id", "license").agg(F.max(F.struct("containment", "word")).alias("best"))
    return named.select("doc_id", "license", "best.containment", (-F.col("best.word")).alias("word"))


def run_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Notices, headers and full texts of common licenses in the documents."""
    notices = spark.createDataFrame(common_licenses(), "license string, text string")
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"), notices)
