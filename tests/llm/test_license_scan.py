"""License phrases against a plain search; templates against texts with and without their regions."""

import random
import re

from verdant.llm.license_scan import BASE_PHRASES, TemplateAutomaton, scan_licenses


def words(text):
    return text.split()


def test_optional_and_replaceable_regions():
    t = TemplateAutomaton("a [b c] {1-2} d [e]")
    accepted = ["a x d", "a b c x d", "a x y d e", "a b c x y d", "a b c d", "a d d"]
    rejected = ["a d", "a x y z d", "a b x y d", "x a x d", "a b c x", ""]
    assert [s for s in accepted if not t.matches(words(s), 0)] == []
    assert [s for s in rejected if t.matches(words(s), 0)] == []
    assert t.matches(words("q a x d q"), 1) and t.first_words == {"a"}
    assert TemplateAutomaton("[a] [b] c").first_words == {"a", "b", "c"}


def plain(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    hits = [(i, label) for p, label in BASE_PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
    at = [i for i, _ in hits]
    return len(w), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits}))


def test_base_phrases_match_plain_search(spark):
    rnd = random.Random(4)
    parts = ["cc", "BY", "by", "General", "public", "license", "All", "rights", "reserved", "é", "x1", "cc-by", "GNU"]
    texts = [None, "", "...", "cc by", "ccby", "cc\x80by", "word " * 30000 + "cc by"] + ["".join(rnd.choice(parts) + rnd.choice([" ", ", ", "\n"]) for _ in range(rnd.randint(1, 60))) for _ in range(300)]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)] + [(None, "cc by", "mine")], "doc_id long, text string, labels string")
    out = scan_licenses(df).collect()
    assert len(out) == len(texts) + 1
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in out if r.doc_id is not None}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in out)
    assert scan_licenses(df.limit(0)).count() == 0


MIT = """Copyright (c) 2024 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
* Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
Neither the name of the owner nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_notices_are_labelled(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "Licensed under the Apache License, Version 1.1.": "",
        "Released under the MIT License.": "mit",
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "Licensed under CC BY-NC.": "cc-by,cc-by-nc",
        "Licensed under CC BY-SA.": "cc-by,cc-by-sa",
        "Creative Commons Attribution-NonCommercial": "cc-by-nc",
        "All rights reserved.": "reserved",
        "Permission to use this text was never given.": "",
        "Apache License\nVersion 2.0, January 2004": "apache-2.0",
        "This is not licensed under the MIT license. It isn't released under the MIT license either.": "",
        MIT: "mit",
        MIT.replace("conditions:", "conditions: It shall not be used commercially."): "",
        MIT.replace("sublicense, ", ""): "",
        BSD: "bsd",
        re.sub("Neither.*permission\\.", "", BSD): "bsd",
        re.sub("Neither.*permission\\.", "No military use.", BSD): "",
    }
    df = spark.createDataFrame([(t, t) for t in cases], "doc_id string, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(df).collect()} == cases
