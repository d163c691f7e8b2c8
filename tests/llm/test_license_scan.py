import random
from itertools import combinations

from searchtrends.llm.license_scan import align, license_notices, rising
from searchtrends.llm.license_texts import LICENSES


def test_longest_rising_run():
    r = random.Random(1)
    for _ in range(200):
        values = r.sample(range(12), r.randint(0, 9))
        found = [values[i] for i in rising(values)]
        longest = max(n for n in range(len(values) + 1) for c in combinations(values, n) if list(c) == sorted(c))
        assert found == sorted(found) and len(found) == longest


def test_alignment_keeps_order_and_words():
    r = random.Random(2)
    for _ in range(300):
        template = [r.randint(0, 9) for _ in range(r.randint(0, 15))]
        text = [w for w in template if r.random() < 0.8] + [r.randint(0, 20) for _ in range(r.randint(0, 9))]
        pairs = align(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    assert align([1, 2, 3, 9, 4, 5], [1, 2, 3, 4, 5]) == [(0, 0), (1, 1), (2, 2), (4, 3), (5, 4)]


def test_notices_are_found_where_they_stand(spark):
    mit, apache = LICENSES["MIT"], LICENSES["Apache-2.0"]
    long_text = mit[-1].replace("free of charge", "free of any charge").upper()
    rows = [
        (1, "Der Text — é.\nReleased  under\nthe MIT-License."),
        (2, f"the of and {long_text} the end. {apache[0]}. {apache[0]}!"),
        (3, "Licensed under CC BY-NC 4.0."),
        (4, "Licensed under CC BY 4.0 and under the sea of licenses, version none."),
        (5, "The license of the software is under the table."),
        (6, None),
        (7, ""),
        (8, "word the " * 60_000 + "This work is licensed under the GNU General Public License, version 3."),
        (None, "released under the mit license"),
        (3, "Licensed under CC BY-NC 4.0."),
    ]
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, start int")
    found = license_notices(docs).collect()
    texts = dict(rows)
    names = sorted((r.doc_id or 0, texts[r.doc_id][r.start : r.end], r.license) for r in found)
    assert names == [
        (0, "released under the mit license", "MIT"),
        (1, "Released  under\nthe MIT-License", "MIT"),
        (2, apache[0], "Apache-2.0"),
        (2, apache[0], "Apache-2.0"),
        (2, long_text.strip(" ."), "MIT"),
        (3, "Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"),
        (3, "Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"),
        (4, "Licensed under CC BY 4.0", "CC-BY-4.0"),
        (8, "licensed under the GNU General Public License, version 3", "GPL-3.0"),
    ]
    assert all(r.coverage >= 0.8 for r in found)


def test_similar_notices_keep_their_own_names(spark):
    header = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public
    License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
    conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution."""
    endorse = """ 3. Neither the name of Some Company nor the names of its contributors may be used to endorse or promote products
    derived from this software without specific prior written permission."""
    expected = {
        "Licensed under the Mozilla Public License": [],
        "Licensed under the Eclipse Public License": [],
        "Licensed under the MIT-0 License": [],
        "Licensed under the MIT or Apache 2.0 License": ["MIT"],
        "Licensed under the GNU General Public License v2": ["GPL-2.0"],
        "Licensed under the GNU General Public License (GPL), version 3": ["GPL-3.0"],
        "Licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "Licensed under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1"],
        "Licensed under the Mozilla Public License, version 2.0": ["MPL-2.0"],
        "Licensed under the Apache License, Version 1.1": [],
        "Licensed under the Apache License, Version 2.1": [],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "Licensed under CC BY-ND 4.0": ["CC-BY-ND-4.0"],
        "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "Licensed under CC BY 2.5": [],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
        "Released under the BSD 2-Clause License": ["BSD-2-Clause"],
        header.format("", 2): ["GPL-2.0"],
        header.format("", 3): ["GPL-3.0"],
        header.format("Lesser ", 2.1): ["LGPL-2.1"],
        header.format("Affero ", 3): ["AGPL-3.0"],
        bsd: ["BSD-2-Clause"],
        bsd + endorse: ["BSD-3-Clause"],
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {text: [] for text in expected}
    for r in license_notices(docs).collect():
        found[list(expected)[r.doc_id]].append(r.license)
    assert found == expected


def test_empty_table(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
