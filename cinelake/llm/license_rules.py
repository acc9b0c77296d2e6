r"""Recognises licences by the sentences they are made of, with DataFrame functions only.

A text is reduced to its words in lower case and the marks between its parts: a part ends after
a full stop, colon, semicolon, question or exclamation mark before white space, and at a line
break.  Each run of whole parts that reads as an entry of ``SENTENCES`` becomes its identifier.
So a known sentence may hold such marks itself ("v. 2.0") and may be wrapped, perhaps behind
comment signs.  The identifiers of a text, in order, are matched against ``RULES`` from the
first to the last.  A rule takes the sentences it matches, so the grant of a longer licence is
not taken for a shorter one.

Every row is worked on by itself: no shuffle, and a text of any length is read whole.  Texts
without a known sentence, empty and null ones are left out of the result; repeated rows stay.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.landing import read_landed

#: Licence sentences in lower case, without punctuation, by identifier; * stands for one to twelve words.
SENTENCES = {
    "mit-named": ["released under the mit license", "licensed under the mit license",
                  "this project is licensed under the mit license", "spdx license identifier mit",
                  "this project is licensed under the mit license see the * file for details",
                  "this project is licensed under the terms of the mit license"],
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction including "
        "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
        "copies of the software and to permit persons to whom the software is furnished to do so subject to "
        "the following conditions"],
    "mit-notice": [
        "the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software"],
    "as-is": ["the software is provided as is without warranty of any kind express or implied including but not "
              "limited to the warranties of merchantability fitness for a particular purpose and noninfringement"],
    "isc-grant": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "isc-named": ["licensed under the isc license", "spdx license identifier isc"],
    "bsd-grant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions "
                   "and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of "
                   "conditions and the following disclaimer in the documentation and or other materials provided "
                   "with the distribution"],
    "bsd-names": ["neither the name of the copyright holder nor the names of its contributors may be used to "
                  "endorse or promote products derived from this software without specific prior written permission",
                  "neither the name of * nor the names of its contributors may be used to endorse or promote products "
                  "derived from this software without specific prior written permission",
                  "the name of * may not be used to endorse or promote products derived from this software without "
                  "specific prior written permission"],
    "bsd2-named": ["spdx license identifier bsd 2 clause", "licensed under the bsd 2 clause license"],
    "bsd3-named": ["spdx license identifier bsd 3 clause", "licensed under the bsd 3 clause license",
                   "use of this source code is governed by a bsd style license that can be found in the license file"],
    "zlib-grant": ["permission is granted to anyone to use this software for any purpose including commercial "
                   "applications and to alter it and redistribute it freely subject to the following restrictions",
                   "spdx license identifier zlib"],
    "boost-named": ["distributed under the boost software license version 1 0", "spdx license identifier bsl 1 0"],
    "eclipse-named": ["this program and the accompanying materials are made available under the terms of the eclipse "
                      "public license 2 0 which is available at * epl 2 0", "spdx license identifier epl 2 0",
                      "licensed under the eclipse public license version 2 0"],
    "apache-named": ["licensed under the apache license version 2 0", "spdx license identifier apache 2 0",
                     "released under the apache license version 2 0"],
    "apache-header": ["licensed under the apache license version 2 0 the license"],
    "apache-use": ["you may not use this file except in compliance with the license"],
    "mpl-named": ["this source code form is subject to the terms of the mozilla public license v 2 0",
                  "spdx license identifier mpl 2 0", "licensed under the mozilla public license version 2 0"],
    "gpl2-named": ["this work is licensed under the gnu general public license version 2",
                   "licensed under the gnu general public license version 2", "spdx license identifier gpl 2 0 only"],
    "gpl3-named": ["this work is licensed under the gnu general public license version 3",
                   "licensed under the gnu general public license version 3", "spdx license identifier gpl 3 0 only"],
    "gpl2-or-later": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation either version 2 of the license or "
        "at your option any later version", "spdx license identifier gpl 2 0 or later"],
    "gpl3-or-later": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation either version 3 of the license or "
        "at your option any later version", "spdx license identifier gpl 3 0 or later"],
    "lgpl21-or-later": [
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
        "general public license as published by the free software foundation either version 2 1 of the license or "
        "at your option any later version", "spdx license identifier lgpl 2 1 or later"],
    "lgpl3-or-later": [
        "this * is free software you can redistribute it and or modify it under the terms of the gnu lesser "
        "general public license as published by the free software foundation either version 3 of the license or "
        "at your option any later version", "spdx license identifier lgpl 3 0 or later"],
    "agpl3-or-later": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu affero "
        "general public license as published by the free software foundation either version 3 of the license or "
        "at your option any later version", "spdx license identifier agpl 3 0 or later"],
    "lgpl21-named": ["spdx license identifier lgpl 2 1 only"],
    "lgpl3-named": ["spdx license identifier lgpl 3 0 only"],
    "agpl3-named": ["spdx license identifier agpl 3 0 only",
                    "licensed under the gnu affero general public license version 3"],
    "cc0": ["to the extent possible under law * has waived all copyright and related or neighboring rights to *",
            "spdx license identifier cc0 1 0", "licensed under cc0 1 0"],
    "cc-by": ["licensed under cc by 4 0", "this work is licensed under a creative commons attribution 4 0 "
              "international license"],
    "cc-by-sa": ["licensed under cc by sa 4 0", "this work is licensed under a creative commons attribution "
                 "sharealike 4 0 international license"],
    "cc-by-nc": ["licensed under cc by nc 4 0", "this work is licensed under a creative commons attribution "
                 "noncommercial 4 0 international license"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
}

#: Licences and the identifiers that make them up, in this order; the first that fits takes them.
RULES = [
    ("MIT", ["mit-named", "mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-named"]),
    ("ISC", ["isc-named", "isc-grant"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-named"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-2-Clause", ["bsd2-named"]),
    ("BSD-3-Clause", ["bsd3-named"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-named"]),
    ("EPL-2.0", ["eclipse-named"]),
    ("Apache-2.0", ["apache-header", "apache-use"]),
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-named"]),
    ("MPL-2.0", ["mpl-named"]),
    ("GPL-2.0-or-later", ["gpl2-or-later"]),
    ("GPL-3.0-or-later", ["gpl3-or-later"]),
    ("GPL-2.0-only", ["gpl2-named"]),
    ("GPL-3.0-only", ["gpl3-named"]),
    ("LGPL-2.1-or-later", ["lgpl21-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl3-or-later"]),
    ("AGPL-3.0-or-later", ["agpl3-or-later"]),
    ("LGPL-2.1-only", ["lgpl21-named"]),
    ("LGPL-3.0-only", ["lgpl3-named"]),
    ("AGPL-3.0-only", ["agpl3-named"]),
    ("CC0-1.0", ["cc0"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("Unlicense", ["unlicense"]),
]

#: Each known sentence holds one of these words, so texts without them need no look-up.
CLUES = "licen[sc]e|redistribut|permission|warranty|copyright|unencumbered"
_ANY_WORDS = "[a-z0-9]+(?:[ \\n][a-z0-9]+){0,11}?"
_ANY_CLUE = f"(?i){CLUES}"
#: A known sentence from the start of a part to the end of one; of two that begin alike, the longer.
_KNOWN = "(?m)^(?:{})$".format(
    "|".join(s.replace(" ", "[ \\n]").replace("*", _ANY_WORDS) for s in sorted((s for said in SENTENCES.values() for s in said), key=len, reverse=True))
)


def _identifiers(text: Column) -> Column:
    """The identifiers of the known sentences of a text, in order."""
    known = F.create_map(*[F.lit(x) for name, said in SENTENCES.items() for s in said for x in (s, name)])
    parts = F.lower(F.regexp_replace(text, r"(?<=[.;:!?])\s+", "\n"))
    plain = F.regexp_replace(F.regexp_replace(parts, r"[^a-z0-9\n]+", " "), r" ?\n[ \n]*", "\n")
    said = F.regexp_extract_all(F.trim(plain), F.lit(_KNOWN), F.lit(0))

    def identifier(sentence: Column) -> Column:
        sentence = F.translate(sentence, "\n", " ")
        for open_ in (s for own in SENTENCES.values() for s in own if "*" in s):
            words = open_.replace("*", ".+")
            sentence = F.when(sentence.rlike(f"^{words}$"), F.lit(open_)).otherwise(sentence)
        return known[sentence]

    return F.transform(said, identifier)


def find_licenses(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text) with a known sentence: licenses, and the identifiers found.

    ``licenses`` names each licence once, in the order of ``RULES``; it is empty if only parts
    of a licence were found.
    """
    found = documents.where(F.col("text").rlike(_ANY_CLUE)).select("doc_id", _identifiers(F.col("text")).alias("sentence_ids"))
    found = found.where(F.size("sentence_ids") > 0)
    # Identifiers are written one after the other, each in angle brackets; a rule cuts out what it matches.
    rest = F.concat(F.lit("<"), F.array_join("sentence_ids", "><"), F.lit(">"))
    found = found.withColumn("_rest", rest).withColumn("licenses", F.array().cast("array<string>"))
    for license_, names in RULES:
        rule = re.escape("".join(f"<{name}>" for name in names))
        hit = F.col("_rest").rlike(rule)
        found = found.withColumns({
            "licenses": F.when(hit, F.array_union("licenses", F.array(F.lit(license_)))).otherwise(F.col("licenses")),
            "_rest": F.regexp_replace("_rest", rule, ""),
        })
    return found.select("doc_id", "licenses", "sentence_ids")


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in the documents table."""
    return find_licenses(read_landed(spark, folder, "documents", ["doc_id", "text"]))
