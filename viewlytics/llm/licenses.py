"""Licences in texts: lines, sentences, paragraphs and whole texts compared to known wordings by word bigrams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Least Dice coefficient of the word bigrams, repeats included.
SIMILARITY = 0.8

#: Texts of short licences, as their authors publish them, without the copyright line.
MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:"""
MIT_REST = """
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:"""
BSD_TWO = """
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
BSD_REST = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies."""
ISC_REST = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
APACHE_REST = """
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""
MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

#: Known wordings.  "BSD" names what all BSD licences share.
NOTICES = [
    ("MIT", MIT_GRANT),
    ("MIT", MIT_GRANT + MIT_REST),
    ("BSD", BSD_GRANT),
    ("BSD-2-Clause", BSD_GRANT + BSD_TWO),
    ("BSD-2-Clause", BSD_GRANT + BSD_TWO + BSD_REST),
    ("BSD-3-Clause", BSD_THIRD),
    ("BSD-3-Clause", BSD_GRANT + BSD_TWO + BSD_THIRD),
    ("BSD-3-Clause", BSD_GRANT + BSD_TWO + BSD_THIRD + BSD_REST),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", ISC_GRANT),
    ("ISC", ISC_GRANT + ISC_REST),
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", APACHE_HEADER + APACHE_REST),
    ("MPL-2.0", MPL_HEADER),
]

#: Names under which licences are referred to.
NAMES = [
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD", "BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
]
for _id, _name in NAMES:
    NOTICES += [(_id, f"{_lead} under the {_name}.") for _lead in ("Licensed", "Released", "This work is licensed")]

#: Creative Commons licences: identifier, abbreviation, full name.
CREATIVE_COMMONS = [
    ("CC-BY-4.0", "CC BY 4.0", "Attribution"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0", "Attribution-ShareAlike"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0", "Attribution-NonCommercial"),
]
for _id, _short, _name in CREATIVE_COMMONS:
    NOTICES += [(_id, f"Licensed under {_short}."), (_id, f"This work is licensed under a Creative Commons {_name} 4.0 International License.")]

#: Licences named with a version: identifier without it, full name, abbreviation, versions, what the usual notice calls the work.
VERSIONED = [
    ("GPL", "GNU General Public License", ("2", "3"), "program"),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3"), "library"),
    ("AGPL", "GNU Affero General Public License", ("3",), "program"),
    ("MPL", "Mozilla Public License", ("2.0",), None),
]
for _short, _full, _versions, _work in VERSIONED:
    for _version in _versions:
        _dotted = _version if "." in _version else f"{_version}.0"
        for _suffix, _later in (("-only", ""), ("-or-later", " or later")) if _work else (("", ""),):
            _id = f"{_short}-{_dotted}{_suffix}"
            NOTICES += [
                (_id, f"This work is licensed under the {_full}, version {_version}{_later}."),
                (_id, f"Licensed under the {_full}, version {_version}{_later}."),
                (_id, f"Licensed under the {_full} v{_dotted}{_later}."),
                (_id, f"Licensed under the {_short}-{_dotted} License{_later}."),
                (_id, f"Licensed under {_short}-{_dotted}{_later}."),
                (_id, f"Licensed under the {_short} v{_version}{_later}."),
                (_id, f"Licensed under the {_short}v{_version} License{_later}."),
                (_id, f"Released under {_short} version {_version}{_later}."),
            ]
        if _work:
            _free = f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the {_full}"
            NOTICES += [
                (f"{_short}-{_dotted}-or-later", f"{_free} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."),
                (f"{_short}-{_dotted}-only", f"{_free} as published by the Free Software Foundation, version {_version} of the License."),
                (f"{_short}-{_dotted}-only", f"{_free} version {_version} as published by the Free Software Foundation."),
            ]
NOTICES += [(_id, f"SPDX-License-Identifier: {_id}") for _id in sorted({name for name, _ in NOTICES} - {"BSD"})]


def words(text: Column) -> Column:
    """Runs of a-z and 0-9 after lower-casing; one empty word if there are none."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")


def bigrams(of: str) -> Column:
    """Pairs of neighbours in an array column of at least two words, repeats included."""
    return F.expr(f"transform(sequence(1, size({of}) - 1), k -> concat({of}[k - 1], ' ', {of}[k]))")


def notice_table(spark: SparkSession, notices: list[tuple[str, str]], least: float) -> DataFrame:
    """Rows (size, notices, marks): the notices that a passage of ``size`` bigrams could reach ``least`` with.

    A passage without any of the bigrams in ``marks`` reaches it with none of
    them: for each notice they are one more than it may lack, longest first as
    these are rare.
    """
    texts = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in notices))
    known = (
        spark.range(1).select(F.inline(texts)).select("license", words(F.col("text")).alias("words")).where("size(words) > 1")
        .select("license", bigrams("words").alias("known"), (F.size("words") - 1).alias("n_known"))
    )
    low, high = F.ceil(F.col("n_known") * (least / (2 - least))), F.floor(F.col("n_known") * ((2 - least) / least))
    sized = known.withColumn("size", F.explode(F.sequence(low.cast("int"), high.cast("int"))))
    counted = F.transform(F.array_distinct("known"), lambda x: F.struct((-F.length(x)).alias("rank"), x.alias("pair"), _times(F.col("known"), x).alias("times")))
    common = F.ceil((F.col("size") + F.col("n_known")) * (least / 2) - 1e-6).cast("int")
    sized = sized.withColumn("pairs", F.array_sort(counted))
    marks = F.slice("pairs.pair", F.lit(1), F.greatest(F.col("n_known") - common + 1, F.lit(0)))
    return sized.withColumn("marks", marks).groupBy("size").agg(
        F.collect_list(F.struct("license", "pairs", "n_known")).alias("notices"), F.array_distinct(F.flatten(F.collect_list("marks"))).alias("marks")
    )


def _times(pairs: Column, pair: Column) -> Column:
    return F.size(F.filter(pairs, lambda x: x == pair))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = SIMILARITY) -> DataFrame:
    """Rows (doc_id, license, similarity, n_matches): the licences that a document holds or names.

    Compared are each line, sentence and paragraph, and the whole text, by the
    Dice coefficient 2 c / (a + b) of a and b word bigrams with c common ones.
    It is at most 2 min(a, b) / (a + b), so a passage meets only wordings whose
    size allows ``least``: the two are joined on the passage's size.  Each
    passage counts for the closest wording, of equal ones for the first by
    name.  Equal passages of a document count once.  Null and empty texts hold
    no licence; repeated rows count again.
    """
    text = F.col("text")
    paragraphs = F.split(text, r"\n\s*\n")
    sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(p, r"(?<=[.!?])\s+")))
    passages = F.array_distinct(F.concat(F.split(text, "\n"), sentences, paragraphs, F.array(text)))
    sized = (
        docs.select("doc_id", F.explode(passages).alias("passage"))
        .select("doc_id", words(F.col("passage")).alias("words")).withColumn("size", F.size("words") - 1)
    )
    near = sized.join(F.broadcast(notice_table(docs.sparkSession, notices, least)), "size").where(F.arrays_overlap(bigrams("words"), "marks"))
    own = near.select("doc_id", "size", "notices", bigrams("words").alias("own"))
    common = lambda pairs: F.aggregate(pairs, F.lit(0), lambda total, x: total + F.least(x["times"], _times(F.col("own"), x["pair"])))
    compared = F.transform("notices", lambda n: F.struct((-2 * common(n["pairs"]) / (F.col("size") + n["n_known"])).alias("distance"), n["license"].alias("license")))
    closest = own.select("doc_id", F.array_min(compared).alias("best")).select("doc_id", "best.license", (-F.col("best.distance")).alias("similarity"))
    found = closest.where(F.col("similarity") >= least)
    return found.groupBy("doc_id", "license").agg(F.max("similarity").alias("similarity"), F.count("*").alias("n_matches"))
