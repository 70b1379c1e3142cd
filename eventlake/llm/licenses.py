"""Licence statements in documents, recognised sentence by sentence.

Texts are brought to a plain form and searched for the sentences of known licences. Such a sentence may begin
and end where one of the text does, or where a line does, as headings and copyright lines often have no end mark.
The identifiers of those found, in the order of the text, are then held against the licence
rules: a rule applies if its sentences occur in its order. Other sentences may stand between them.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shared import text_of

#: Licence rules: SPDX identifier and the sentences that must occur, in order, as published in the
#: licence, its standard notice or its usual short form.
RULES = [
    ("MIT", ["Released under the MIT License."]),
    ("MIT", ["Licensed under the MIT License."]),
    ("MIT", ["This project is licensed under the MIT License."]),
    (
        "MIT",
        [
            'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        ],
    ),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0."]),
    (
        "Apache-2.0",
        [
            'Licensed under the Apache License, Version 2.0 (the "License");',
            "you may not use this file except in compliance with the License.",
            "You may obtain a copy of the License at",
            "http://www.apache.org/licenses/LICENSE-2.0",
        ],
    ),
    (
        "Apache-2.0",
        [
            'Licensed under the Apache License, Version 2.0 (the "License");',
            "you may not use this file except in compliance with the License.",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ],
    ),
    ("GPL-3.0-only", ["This work is licensed under the GNU General Public License, version 3."]),
    (
        "GPL-3.0-or-later",
        [
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
        ],
    ),
    (
        "GPL-2.0-or-later",
        [
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
        ],
    ),
    (
        "BSD-2-Clause",
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        ],
    ),
    (
        "BSD-3-Clause",
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        ],
    ),
    ("ISC", ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain."]),
    ("CC-BY-4.0", ["Licensed under CC BY 4.0."]),
    ("CC-BY-4.0", ["This work is licensed under a Creative Commons Attribution 4.0 International License."]),
    ("CC-BY-SA-4.0", ["Licensed under CC BY-SA 4.0."]),
    ("CC-BY-SA-4.0", ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."]),
    ("CC-BY-NC-4.0", ["Licensed under CC BY-NC 4.0."]),
    ("CC-BY-NC-4.0", ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."]),
    ("LicenseRef-all-rights-reserved", ["All rights reserved."]),
]

#: Licences that are left out where the other one applies too, whose rule goes on where theirs ends.
PART_OF = {"BSD-2-Clause": "BSD-3-Clause"}

#: A sentence ends with a mark before white space, or with a line that has no letter or number.
SENTENCE_END = r"(?<=[.:;!?])\s+|\n[^\p{L}\p{N}\n]*\n"


def plain(text: Column) -> Column:
    """A text in lower case, with one space for all that isn't a letter or a number.

    Its lines stay apart, and there is an empty line after each sentence.
    """
    words = F.regexp_replace(F.regexp_replace(F.lower(text), SENTENCE_END, "\n\n"), r"[^\p{L}\p{N}\n]+", " ")
    return F.trim(F.regexp_replace(words, " ?\n ?", "\n"))


def licence_statements(documents: DataFrame, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """The licences that each row of ``documents`` (doc_id, text) states.

    Returns doc_id, licences (identifiers in the order of their names, without repeats) and
    sentence_ids (the known sentences in the text, in its order, numbered by their first place in
    ``rules``). A text that states no licence, an empty one or a null has empty lists. The table of known
    sentences is as large as the rules and is sent to all tasks. Rows that share a doc_id get
    the statements of all of them; other columns are ignored.
    """
    spark = documents.sparkSession
    # Rules go through the same splitting as texts, as one sentence of theirs may hold several.
    listed = spark.createDataFrame([(i, "\n\n".join(lines)) for i, (_, lines) in enumerate(rules)], "rule int, text string")
    split = listed.select("rule", F.posexplode(F.split(plain(F.col("text")), "\n\n+")).alias("at", "sentence"))
    split = split.select("rule", "at", F.replace("sentence", F.lit("\n"), F.lit(" ")).alias("sentence")).where("sentence != ''").orderBy("rule", "at").collect()
    ids: dict[str, int] = {}
    patterns: dict[int, str] = {}
    for row in split:
        number = ids.setdefault(row["sentence"], len(ids))
        patterns[row["rule"]] = patterns.get(row["rule"], "^") + f"(?>.*? {number} )"
    known = spark.createDataFrame([(number, sentence) for sentence, number in ids.items()], "sentence_id int, sentence string")

    # The longest known sentence from the start of each line, which may go on over line ends but not over an empty line.
    longest_first = sorted(ids, key=len, reverse=True)
    search = "(?m)^(?=(" + "|".join(sentence.replace(" ", "[ \n]") for sentence in longest_first) + ")$)"
    runs = documents.select("doc_id", F.posexplode(F.regexp_extract_all(plain(text_of(documents)), F.lit(search))).alias("at", "run"))
    # Shorter ones from the same start end with one of its lines.
    lines = F.split("run", "\n")
    starts = F.transform(F.sequence(F.lit(1), F.size(lines)), lambda n: F.array_join(F.slice(lines, 1, n), " "))
    sentences = runs.select("doc_id", "at", F.posexplode(starts).alias("line_ends", "sentence"))
    found = sentences.join(F.broadcast(known), "sentence").groupBy("doc_id")
    found = found.agg(F.sort_array(F.collect_list(F.struct("at", "line_ends", "sentence_id"))).alias("found"))
    found = found.select("doc_id", F.col("found.sentence_id").alias("sentence_ids"))
    sequence = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))
    stated = F.array(*(F.when(sequence.rlike(pattern), F.lit(rules[i][0])) for i, pattern in patterns.items()))
    found = found.withColumn("licences", F.array_sort(F.array_distinct(F.array_compact(stated))))
    for part, whole in PART_OF.items():
        found = found.withColumn("licences", F.when(F.array_contains("licences", whole), F.array_remove("licences", part)).otherwise(F.col("licences")))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("sentence_ids", F.array().cast("array<int>")).alias("sentence_ids"),
    )
